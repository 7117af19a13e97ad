-- Document, home, alternate and USD amounts of every in-scope receivable line.
WITH grp AS (
    SELECT cmpcode, code, min(grpcode) AS grpcode FROM ledger_group
    WHERE grpcode IN ('CAD', 'USD', 'USE') GROUP BY cmpcode, code
),
cmp AS (
    SELECT * FROM (VALUES ('C165', 'CAD', 'USD'), ('C310', 'CAD', 'USD'), ('U125', 'USD', 'CAD'))
        AS t(code, homecur, dualcur)
),
x AS (
    SELECT l.*, h.curdoc, g.grpcode, c.homecur, c.dualcur,
           CASE WHEN l.cmpcode LIKE 'U%' THEN g.grpcode = 'CAD' ELSE g.grpcode = 'USE' END AS has_alt
    FROM ledger_line l
    JOIN ledger_head h ON h.cmpcode = l.cmpcode AND h.doccode = l.doccode AND trim(h.docnum) = trim(l.docnum)
    JOIN cmp c ON c.code = l.cmpcode
    LEFT JOIN grp g ON g.cmpcode = l.cmpcode AND g.code = l.el5
    WHERE l.el1 IN ('112111', '112121') AND l.matchlevel = 5 AND l.statpay IN (84, 89)
)
SELECT cmpcode, doccode, docnum, doclinenum, grpcode, curdoc AS doccurr, homecur AS homecurr,
       CASE WHEN has_alt THEN CASE WHEN curdoc = homecur THEN dualcur ELSE homecur END END AS altcurr,
       valuedoc AS val_doc, valuehome AS val_home,
       CASE WHEN has_alt THEN CASE WHEN curdoc = homecur THEN valuedual ELSE valuehome END END AS val_alt,
       CASE WHEN homecur = 'USD' THEN valuehome ELSE valuedual END AS val_norm
FROM x
