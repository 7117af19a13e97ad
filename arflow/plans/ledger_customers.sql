-- Latest live version of each ledger customer with its billing address and sales contacts.
WITH cand AS (
    SELECT e.*, g.grpcode,
           CASE WHEN e.code LIKE 'CJN%' THEN e.code WHEN substr(e.code, 10, 3) = '000' THEN substr(e.code, 4, 6)
                ELSE substr(e.code, 4, 9) END AS custid,
           CASE WHEN e.code LIKE 'CJN%' OR substr(e.code, 10, 3) = '000' THEN NULL
                ELSE substr(e.code, 4, 6) END AS parent
    FROM ledger_element e
    JOIN ledger_group g ON g.cmpcode = e.cmpcode AND g.code = e.code AND g.grpcode IN ('CAD', 'USD', 'USE')
    WHERE e.elmlevel = 5 AND e.code LIKE 'C%' AND e.code NOT LIKE 'CER%' AND e.deldate IS NULL
      AND e.cmpcode IN ('C165', 'C310', 'U125')
),
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY custid
                                     ORDER BY moddate DESC NULLS FIRST, cmpcode, code, grpcode) AS rn
        FROM cand
    ) WHERE rn = 1
),
addr AS (
    SELECT *, row_number() OVER (PARTITION BY cmpcode, elmcode, elmlevel, catagory
                                 ORDER BY add1 NULLS LAST, add2 NULLS LAST, add3 NULLS LAST,
                                          add5 NULLS LAST, add6 NULLS LAST, country NULLS LAST,
                                          postcode NULLS LAST, lang NULLS LAST) AS rn
    FROM ledger_address WHERE catagory IN ('BILL TO', 'SALES REP')
),
lc AS (
SELECT b.custid, b.name, bill.add1, bill.add2, bill.add3, bill.add5 AS city, bill.add6 AS stateprov,
       bill.country, bill.postcode, b.dateaccopened AS createdate,
       TRY_CAST(CASE WHEN b.terms LIKE 'D%' THEN
                     CASE WHEN regexp_full_match(substr(b.terms, 2, 3), '[0-9]+') THEN CAST(substr(b.terms, 2, 3) AS INTEGER) END
                     WHEN b.terms = '00LL' THEN
                     CASE b.crref WHEN 'Direct Bond without DSL' THEN 96 WHEN 'Month End Settlement' THEN 98
                                  WHEN 'Direct GST' THEN 22 WHEN 'Direct Bond' THEN 22 ELSE -1 END
                     ELSE -1 END AS TINYINT) AS terms,
       CASE WHEN b.parent IS NULL THEN b.crlim END AS creditlim,
       b.repcode1 AS corpcode, b.crlimdate,
       CASE b.elmstat WHEN 'ACTIVE' THEN NULL WHEN 'CANCEL' THEN 'C' WHEN 'CREDIT HOLD' THEN 'H' ELSE b.elmstat END AS acctstat,
       b.statuser AS accttype,
       CASE b.crref WHEN 'Direct Bond without DSL' THEN 'I' WHEN 'Direct GST' THEN 'G' WHEN 'Self Clear' THEN 'C'
                    WHEN 'Open Terms' THEN 'B' WHEN 'Direct Bond' THEN 'D' WHEN 'Month End Settlement' THEN 'M' END AS bondtype,
       b.statmemo AS prevco, b.sic, bill.lang AS cst, rep.add1 AS csm, rep.add3 AS msd, rep.add2 AS sc,
       b.cragency AS waivertype, b.grpcode AS invcurr, b.paymentindex AS creditcode, b.parent
FROM best b
LEFT JOIN addr bill ON bill.cmpcode = b.cmpcode AND bill.elmcode = b.code AND bill.elmlevel = b.elmlevel
                   AND bill.catagory = 'BILL TO' AND bill.rn = 1
LEFT JOIN addr rep ON rep.cmpcode = b.cmpcode AND rep.elmcode = b.code AND rep.elmlevel = b.elmlevel
                  AND rep.catagory = 'SALES REP' AND rep.rn = 1
)
SELECT custid, name, add1, add2, add3, city, stateprov, country, postcode, createdate, terms, creditlim,
       CAST(NULL AS DECIMAL(20, 2)) AS ttmrev, CAST(NULL AS VARCHAR) AS sfid, corpcode, crlimdate, acctstat,
       accttype, bondtype, prevco, sic, cst, csm, msd, sc, waivertype, invcurr, creditcode,
       CAST(NULL AS VARCHAR) AS language, parent, CAST(NULL AS TINYINT) AS remitto,
       CAST(NULL AS VARCHAR) AS remarks1, CAST(NULL AS VARCHAR) AS remarks2
FROM lc
