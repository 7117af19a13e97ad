-- Customer id and parent id of every distinct element code.
SELECT code,
       CASE WHEN code LIKE 'CJN%' THEN code WHEN substr(code, 10, 3) = '000' THEN substr(code, 4, 6)
            ELSE substr(code, 4, 9) END AS custid,
       CASE WHEN code LIKE 'CJN%' OR substr(code, 10, 3) = '000' THEN NULL ELSE substr(code, 4, 6) END AS parent
FROM (SELECT DISTINCT code FROM ledger_element)
