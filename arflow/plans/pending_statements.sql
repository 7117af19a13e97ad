-- Statement files to load into an empty master on 2026-10-01: accounting days 2026-04-02 to
-- 2026-09-30 (the master is empty, so its last day is before the six-month floor 2026-04-01), each
-- expected in the file named for the next day, skipping files modified before the floor.
WITH days AS (
    SELECT CAST(d AS DATE) AS acctdate
    FROM range(DATE '2026-04-02', DATE '2026-10-01', INTERVAL 1 DAY) AS t(d)
),
files AS (
    SELECT file_path, max(file_modified) AS file_modified, regexp_extract(file_path, '([^/]*)$', 1) AS file_name
    FROM k84_line GROUP BY file_path
)
SELECT f.file_path, d.acctdate
FROM files f
JOIN days d ON f.file_name = 'lik84' || strftime(d.acctdate + INTERVAL 1 DAY, '%m%d') || '.txt'
WHERE f.file_modified >= TIMESTAMP '2026-04-01 00:00:00'
