-- Detail records of every statement file that has a header, with the file's last header.
WITH t AS (
    SELECT file_path, line_no, trim(line) AS text FROM k84_line WHERE trim(line) <> ''
),
hdr AS (
    SELECT file_path, text AS header FROM (
        SELECT file_path, text, row_number() OVER (PARTITION BY file_path ORDER BY line_no DESC) AS rn
        FROM t WHERE substr(text, 1, 4) = 'AK10'
    ) WHERE rn = 1
)
SELECT t.file_path, t.line_no, substr(t.text, 44, 9) AS xactid,
       CASE WHEN regexp_full_match(substr(h.header, 69, 8), '[0-9]{8}')
            THEN CAST(try_strptime(substr(h.header, 69, 8), '%Y%m%d') AS TIMESTAMP) END AS rptdate,
       CASE WHEN regexp_full_match(substr(h.header, 77, 8), '[0-9]{8}')
            THEN CAST(try_strptime(substr(h.header, 77, 8), '%Y%m%d') AS TIMESTAMP) END AS acctdate,
       CASE WHEN regexp_full_match(substr(h.header, 85, 5), '[0-9]+')
            THEN CAST(substr(h.header, 85, 5) AS INTEGER) END AS secid
FROM t JOIN hdr h USING (file_path)
WHERE substr(t.text, 1, 4) = 'AK20'
