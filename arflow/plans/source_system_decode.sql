-- Source system and original-amount mask of every (document code, customer element) on the ledger.
SELECT doccode, el5,
       CASE WHEN doccode IN ('SALE-INV-CDN', 'SALE-INV-USD') THEN
           CASE substr(el5, 1, 3) WHEN 'CLO' THEN 'LOCUS' WHEN 'CAL' THEN 'Alliance' WHEN 'CSB' THEN 'SmartBorder'
                WHEN 'CJN' THEN 'Jensen' WHEN 'CAS' THEN 'AS400' ELSE 'Unknown' END
           ELSE 'CODA' END AS sourcesys,
       CASE WHEN doccode LIKE 'AR %' OR doccode IN ('SALE-INV-CDN', 'SALE-INV-USD', 'K84 GST CDN') THEN 1 ELSE 0 END AS mask
FROM (SELECT DISTINCT doccode, el5 FROM ledger_line WHERE el5 IS NOT NULL)
