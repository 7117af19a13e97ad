-- Open and paid totals per company and customer over all in-scope receivable lines, as the line
-- stream maintains them once every line has arrived.
SELECT l.cmpcode,
       CASE WHEN l.el5 LIKE 'CJN%' THEN l.el5 WHEN substr(l.el5, 10, 3) = '000' THEN substr(l.el5, 4, 6)
            ELSE substr(l.el5, 4, 9) END AS custid,
       CAST(sum(CASE WHEN l.statpay = 84 THEN l.valuedoc END) AS DECIMAL(30, 2)) AS open_doc,
       CAST(sum(CASE WHEN l.statpay = 89 THEN l.valuedoc END) AS DECIMAL(30, 2)) AS paid_doc,
       count(*) AS lines
FROM ledger_line l
JOIN ledger_head h ON h.cmpcode = l.cmpcode AND h.doccode = l.doccode AND trim(h.docnum) = trim(l.docnum)
WHERE l.el1 IN ('112111', '112121') AND l.matchlevel = 5 AND l.statpay IN (84, 89)
  AND l.cmpcode IN ('C165', 'C310', 'U125')
  AND h.status = 78 AND h.doccode <> 'DISPERSE' AND h.doccode NOT LIKE 'YB%'
GROUP BY 1, 2
