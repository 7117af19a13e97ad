-- Close date of the earliest accounting period containing each day of 2025 and 2026.
WITH days AS (
    SELECT CAST(d AS DATE) AS day
    FROM range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 DAY) AS t(d)
),
hits AS (
    SELECT d.day, c.year, c.period, c.closedate,
           row_number() OVER (PARTITION BY d.day ORDER BY c.year, c.period) AS rn
    FROM days d JOIN month_end_calendar c ON c.startdate <= d.day AND d.day < c.cutoffdate
)
SELECT d.day, h.year, h.period, h.closedate
FROM days d LEFT JOIN hits h ON h.day = d.day AND h.rn = 1
