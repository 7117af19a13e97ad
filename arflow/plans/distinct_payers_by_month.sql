-- Distinct paying customers per company and payment month, over pay records modified from
-- 2025-01-01 up to 2026-10-01 (counted exactly).
WITH paid AS (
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
  AND p.moddate >= TIMESTAMP '2025-01-01 00:00:00' AND p.moddate < TIMESTAMP '2026-10-01 00:00:00'
GROUP BY 1, 2, 3, 4, 5, 6, 7
)
SELECT cmpcode, CAST(date_trunc('month', paydate) AS DATE) AS month, count(DISTINCT custid) AS payers
FROM paid
GROUP BY 1, 2
