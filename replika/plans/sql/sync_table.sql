-- One sync of the sales-line feed into an empty replica: rows fetched before deduplication.
SELECT 'tdsls401' AS "table", COUNT(*) AS "rows", 'SUCCESS' AS "status"
FROM tdsls401
WHERE "timestamp" > TIMESTAMP '1970-01-01 00:00:00'
  AND CAST("ddta" AS DATE) > DATE '2020-01-01'
