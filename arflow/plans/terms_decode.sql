-- Terms code, account status and bond type of every element version.
SELECT cmpcode, code, elmlevel,
       CASE WHEN terms LIKE 'D%' THEN
                CASE WHEN regexp_full_match(substr(terms, 2, 3), '[0-9]+') THEN CAST(substr(terms, 2, 3) AS INTEGER) END
            WHEN terms = '00LL' THEN
                CASE crref WHEN 'Direct Bond without DSL' THEN 96 WHEN 'Month End Settlement' THEN 98
                           WHEN 'Direct GST' THEN 22 WHEN 'Direct Bond' THEN 22 ELSE -1 END
            ELSE -1 END AS terms,
       CASE elmstat WHEN 'ACTIVE' THEN NULL WHEN 'CANCEL' THEN 'C' WHEN 'CREDIT HOLD' THEN 'H' ELSE elmstat END AS acctstat,
       CASE crref WHEN 'Direct Bond without DSL' THEN 'I' WHEN 'Direct GST' THEN 'G' WHEN 'Self Clear' THEN 'C'
                  WHEN 'Open Terms' THEN 'B' WHEN 'Direct Bond' THEN 'D' WHEN 'Month End Settlement' THEN 'M' END AS bondtype
FROM ledger_element
