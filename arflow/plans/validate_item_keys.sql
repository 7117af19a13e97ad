-- Extracted changed items (window 2026-09-01 to 2026-10-01) that break the staging key, NOT NULL or
-- width rules, with the alphabetically first failing rule.
WITH extracted AS (
{changed_items}
),
tagged AS (
    SELECT *, count(*) OVER (PARTITION BY cmpcode, doctype, docnum, custid) AS copies
    FROM extracted
)
SELECT cmpcode, doctype, docnum, custid,
       CASE WHEN copies > 1 THEN 'duplicate_key'
            WHEN cmpcode IS NULL OR custid IS NULL OR doctype IS NULL OR docnum IS NULL OR docdate IS NULL
                 OR postdate IS NULL THEN 'not_null'
            ELSE 'too_long' END AS reason
FROM tagged
WHERE copies > 1
   OR cmpcode IS NULL OR custid IS NULL OR doctype IS NULL OR docnum IS NULL OR docdate IS NULL OR postdate IS NULL
   OR length(cmpcode) > 4 OR length(custid) > 32 OR length(doctype) > 32 OR length(sourcesys) > 32
   OR length(invoiceref) > 32 OR length(xactref) > 32 OR length(custref) > 32 OR length(extref5) > 32
   OR length(docsubtype) > 8 OR length(docdesc) > 48
   OR length(doccurr) > 3 OR length(homecurr) > 3 OR length(altcurr) > 3
