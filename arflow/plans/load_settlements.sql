-- The settlement master after the 2026-09-01 rebuild (settlements paid from 2026-08-25, at 06:00)
-- and the insert-only load of 2026-10-01 at 06:00 (settlements since the day after the latest payment
-- day); one row per key, earliest payment day, NULL key parts equal.
WITH first_window AS (
SELECT p.cmpcode,
       CASE WHEN l.el5 LIKE 'CJN%' THEN l.el5 WHEN substr(l.el5, 10, 3) = '000' THEN substr(l.el5, 4, 6)
            ELSE substr(l.el5, 4, 9) END AS custid,
       p.doccode AS doctype,
       CAST(trim(h.docnum) AS BIGINT) AS docnum,
       p.matchref,
       date_trunc('day', p.moddate) AS paydate,
       h.curdoc AS doccurr,
       CAST(sum(l.valuedoc) AS DECIMAL(20, 2)) AS payval_doc
FROM ledger_payline p
JOIN ledger_line l
  ON l.cmpcode = p.cmpcode AND l.doccode = p.doccode AND l.docnum = p.docnum AND l.doclinenum = p.doclinenum
JOIN ledger_head h
  ON h.cmpcode = p.cmpcode AND h.doccode = p.doccode AND trim(h.docnum) = trim(p.docnum)
WHERE p.matchref <> 0
  AND l.el1 IN ('112111', '112121') AND l.matchlevel = 5
  AND p.cmpcode IN ('C165', 'C310', 'U125')
  AND p.doccode NOT LIKE 'YB%' AND p.doccode <> 'DISPERSE'
  AND p.moddate >= TIMESTAMP '2026-08-25 00:00:00' AND p.moddate < TIMESTAMP '2026-09-01 00:00:00'
GROUP BY 1, 2, 3, 4, 5, 6, 7
),
rebuilt AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY cmpcode, custid, doctype, docnum, matchref
                                     ORDER BY paydate, doccurr NULLS LAST) AS rn
        FROM first_window
    ) WHERE rn = 1
),
later_window AS (
SELECT p.cmpcode,
       CASE WHEN l.el5 LIKE 'CJN%' THEN l.el5 WHEN substr(l.el5, 10, 3) = '000' THEN substr(l.el5, 4, 6)
            ELSE substr(l.el5, 4, 9) END AS custid,
       p.doccode AS doctype,
       CAST(trim(h.docnum) AS BIGINT) AS docnum,
       p.matchref,
       date_trunc('day', p.moddate) AS paydate,
       h.curdoc AS doccurr,
       CAST(sum(l.valuedoc) AS DECIMAL(20, 2)) AS payval_doc
FROM ledger_payline p
JOIN ledger_line l
  ON l.cmpcode = p.cmpcode AND l.doccode = p.doccode AND l.docnum = p.docnum AND l.doclinenum = p.doclinenum
JOIN ledger_head h
  ON h.cmpcode = p.cmpcode AND h.doccode = p.doccode AND trim(h.docnum) = trim(p.docnum)
WHERE p.matchref <> 0
  AND l.el1 IN ('112111', '112121') AND l.matchlevel = 5
  AND p.cmpcode IN ('C165', 'C310', 'U125')
  AND p.doccode NOT LIKE 'YB%' AND p.doccode <> 'DISPERSE'
  AND p.moddate >= (SELECT max(paydate) + INTERVAL 1 DAY FROM rebuilt) AND p.moddate < TIMESTAMP '2026-10-01 00:00:00'
GROUP BY 1, 2, 3, 4, 5, 6, 7
),
fresh AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY cmpcode, custid, doctype, docnum, matchref
                                     ORDER BY paydate, doccurr NULLS LAST) AS rn
        FROM later_window
    ) WHERE rn = 1
)
SELECT cmpcode, custid, doctype, docnum, matchref, paydate, payval_doc, doccurr,
       TIMESTAMP '2026-09-01 06:00:00' AS lastmod
FROM rebuilt
UNION ALL
SELECT f.cmpcode, f.custid, f.doctype, f.docnum, f.matchref, f.paydate, f.payval_doc, f.doccurr,
       TIMESTAMP '2026-10-01 06:00:00' AS lastmod
FROM fresh f
WHERE NOT EXISTS (
    SELECT 1 FROM rebuilt r
    WHERE r.cmpcode IS NOT DISTINCT FROM f.cmpcode AND r.custid IS NOT DISTINCT FROM f.custid
      AND r.doctype IS NOT DISTINCT FROM f.doctype AND r.docnum IS NOT DISTINCT FROM f.docnum
      AND r.matchref IS NOT DISTINCT FROM f.matchref
)
