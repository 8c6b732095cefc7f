-- Sales lines that cannot be replicated correctly, one row per stored copy and reason.
WITH d AS (
    SELECT *, COUNT(*) AS copies FROM tdsls401 GROUP BY ALL
),
ties AS (
    SELECT "orno", "pono", "timestamp" FROM d
    WHERE "timestamp" IS NOT NULL
    GROUP BY "orno", "pono", "timestamp" HAVING COUNT(*) > 1
),
copies AS (
    SELECT d.*, c.i FROM d, LATERAL (SELECT unnest(range(1, d.copies + 1)) AS i) c
)
SELECT "orno", "pono", "timestamp", 'null_key' AS reason, copies FROM copies
WHERE "orno" IS NULL OR "pono" IS NULL
UNION ALL
SELECT "orno", "pono", "timestamp", 'null_timestamp', copies FROM copies WHERE "timestamp" IS NULL
UNION ALL
SELECT "orno", "pono", "timestamp", 'repeat', copies FROM copies WHERE i > 1
UNION ALL
SELECT c."orno", c."pono", c."timestamp", 'tie', c.copies FROM copies c
WHERE EXISTS (
    SELECT 1 FROM ties t
    WHERE t."orno" IS NOT DISTINCT FROM c."orno" AND t."pono" IS NOT DISTINCT FROM c."pono"
      AND t."timestamp" = c."timestamp"
)
