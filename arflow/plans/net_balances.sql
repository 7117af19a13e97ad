-- Year-to-period (2026, period 9) actual USD receivable balance per customer.
SELECT CASE WHEN el5 LIKE 'CJN%' THEN el5 WHEN substr(el5, 10, 3) = '000' THEN substr(el5, 4, 6)
            ELSE substr(el5, 4, 9) END AS custid,
       CAST(sum(full_value) AS DECIMAL(20, 2)) AS balance
FROM ledger_balance
WHERE yr = 2026 AND period <= 9 AND balcode = 'ACTUAL' AND repbasis = 0 AND curcode = 'USD'
  AND el5 LIKE 'C%' AND el1 IN ('112111', '112121') AND cmpcode IN ('C165', 'C310', 'U125')
GROUP BY 1
