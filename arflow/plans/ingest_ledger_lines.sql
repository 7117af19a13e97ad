-- Ledger lines with exactly one header (matched on trimmed company, code and number) and an
-- all-digit document number, typed and trimmed, with the header's dates, currency and status.
WITH heads AS (
    SELECT trim(cmpcode) AS k_cmp, trim(doccode) AS k_code, trim(docnum) AS k_num,
           count(*) AS n, any_value(docdate) AS docdate, any_value(inpdate) AS inpdate,
           any_value(trim(curdoc)) AS curdoc, any_value(status) AS status
    FROM ledger_head GROUP BY 1, 2, 3
)
SELECT trim(l.cmpcode) AS cmpcode, trim(l.doccode) AS doccode, CAST(trim(l.docnum) AS BIGINT) AS docnum,
       l.doclinenum, trim(l.el1) AS el1, trim(l.el5) AS el5, l.matchlevel, l.statpay,
       l.valuedoc, l.valuehome, l.valuedual, trim(l.ref1) AS ref1, trim(l.ref2) AS ref2,
       trim(l.ref3) AS ref3, trim(l.ref4) AS ref4, trim(l.ref5) AS ref5, trim(l.ref6) AS ref6, trim(l.descr) AS descr, l.moddate,
       h.docdate, h.inpdate, h.curdoc, h.status
FROM ledger_line l
JOIN heads h ON h.k_cmp = trim(l.cmpcode) AND h.k_code = trim(l.doccode) AND h.k_num = trim(l.docnum)
WHERE h.n = 1 AND regexp_full_match(trim(l.docnum), '[0-9]+') AND TRY_CAST(trim(l.docnum) AS BIGINT) IS NOT NULL
