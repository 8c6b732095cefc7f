-- Run log after headers at 2024-01-01 05:00, lines at 12:00, purchase lines and headers again
-- at 2024-01-02 05:00.
SELECT 'tdsls400' AS table_name, TIMESTAMP '2024-01-02 05:00:00' AS last_sync,
       'SUCCESS' AS status, CAST(0 AS BIGINT) AS rows_affected
UNION ALL
SELECT 'tdsls401', TIMESTAMP '2024-01-01 12:00:00', 'SUCCESS', COUNT(*)
FROM tdsls401
WHERE "timestamp" > TIMESTAMP '1970-01-01 00:00:00' AND CAST("ddta" AS DATE) > DATE '2020-01-01'
UNION ALL
SELECT 'tdpur401', TIMESTAMP '2024-01-02 05:00:00', 'SUCCESS', COUNT(*) FROM tdpur401
