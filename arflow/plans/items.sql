-- Receivable items: one grain column tells invoices (per document) from other documents (per document and
-- customer element). The customer of the original line decides which amounts of all lines are the alternate ones.
WITH company(cmpcode, homecur, dualcur) AS (
    VALUES ('C165', 'CAD', 'USD'), ('C310', 'CAD', 'USD'), ('U125', 'USD', 'CAD')
),
member AS (
    SELECT cmpcode, code AS el5, min(grpcode) AS grpcode
    FROM ledger_group WHERE grpcode IN ('CAD', 'USD', 'USE') GROUP BY ALL
),
line AS (
    SELECT l.*, trim(l.docnum) AS number, m.grpcode, l.statpay = 84 AS is_open,
           CASE WHEN l.doccode NOT IN ('SALE-INV-CDN', 'SALE-INV-USD') THEN l.el5 END AS grain
    FROM ledger_line l LEFT JOIN member m USING (cmpcode, el5)
    WHERE l.el1 IN ('112111', '112121') AND l.matchlevel = 5 AND l.statpay IN (84, 89)
),
item AS (
    SELECT cmpcode, doccode, number, grain,
           arg_min(line, doclinenum) FILTER (grpcode IS NOT NULL) AS org,
           count(*) FILTER (is_open) AS n_open, max(moddate) FILTER (NOT is_open) AS last_paid,
           bool_or(moddate >= DATE '{start}' AND moddate < DATE '2026-10-01') AS changed,
           sum(valuedoc) FILTER (is_open) AS open_doc, sum(valuedoc) FILTER (NOT is_open) AS pay_doc,
           sum(valuehome) FILTER (is_open) AS open_home, sum(valuehome) FILTER (NOT is_open) AS pay_home,
           sum(valuedual) FILTER (is_open) AS open_dual, sum(valuedual) FILTER (NOT is_open) AS pay_dual
    FROM line GROUP BY ALL
),
posted AS (
    SELECT i.*, c.*, h.docdate, h.inpdate, h.curdoc, {dual} AS by_dual, org.el5 AS el5,
           org.grpcode = CASE WHEN i.cmpcode LIKE 'U%' THEN 'CAD' ELSE 'USE' END AS has_alt,
           CAST(i.doccode LIKE 'AR %' OR i.doccode IN ('SALE-INV-CDN', 'SALE-INV-USD', 'K84 GST CDN') AS INT) AS mask
    FROM item i JOIN company c USING (cmpcode)
    JOIN ledger_head h ON h.cmpcode = i.cmpcode AND h.doccode = i.doccode AND trim(h.docnum) = i.number
    WHERE h.status = 78 AND h.doccode <> 'DISPERSE' AND h.doccode NOT LIKE 'YB%' AND org.valuedoc <> 0
)
SELECT cmpcode,
       CASE WHEN el5 LIKE 'CJN%' THEN el5 WHEN el5[10:12] = '000' THEN el5[4:9] ELSE el5[4:12] END AS custid,
       doccode AS doctype, org.ref4 AS docsubtype, CAST(number AS BIGINT) AS docnum,
       CASE WHEN doccode NOT IN ('SALE-INV-CDN', 'SALE-INV-USD') THEN 'CODA' ELSE coalesce(MAP {{'CLO': 'LOCUS',
           'CAL': 'Alliance', 'CSB': 'SmartBorder', 'CJN': 'Jensen', 'CAS': 'AS400'}}[el5[1:3]], 'Unknown') END AS sourcesys,
       org.ref3 AS invoiceref, CAST(org.el1 AS BIGINT) AS glacct, docdate, CAST(inpdate AS DATE) AS postdate,
       CASE WHEN {cleared} THEN last_paid END AS cleardate, org.descr AS docdesc, org.ref1 AS xactref,
       org.ref2 AS custref, org.ref5 AS extref5, curdoc AS doccurr, homecur AS homecurr,
       CASE WHEN has_alt THEN CASE WHEN by_dual THEN dualcur ELSE homecur END END AS altcurr,
       mask * org.valuedoc AS orgval_doc, mask * org.valuehome AS orgval_home,
       CASE WHEN has_alt THEN mask * CASE WHEN by_dual THEN org.valuedual ELSE org.valuehome END END AS orgval_alt,
       mask * CASE homecur WHEN 'USD' THEN org.valuehome ELSE org.valuedual END AS orgval_norm,
       open_doc AS openval_doc, open_home AS openval_home,
       CASE WHEN has_alt THEN CASE WHEN by_dual THEN open_dual ELSE open_home END END AS openval_alt,
       CASE homecur WHEN 'USD' THEN open_home ELSE open_dual END AS openval_norm,
       pay_doc AS payval_doc, pay_home AS payval_home,
       CASE WHEN has_alt THEN CASE WHEN by_dual THEN pay_dual ELSE pay_home END END AS payval_alt,
       CASE homecur WHEN 'USD' THEN pay_home ELSE pay_dual END AS payval_norm,
       CAST(NULL AS DATE) AS k84acctdate, CAST(NULL AS DATE) AS duedate
FROM posted WHERE {keep}
