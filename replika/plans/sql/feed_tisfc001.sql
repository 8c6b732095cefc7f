-- Production orders after one run against an empty replica.
WITH extracted AS (
    SELECT "pdno", "mitm", "qrdr", "osta", "cprj", "grid", "qdlv", "timestamp"
    FROM "tisfc001"
    WHERE "timestamp" > TIMESTAMP '1970-01-01 00:00:00'
),
cleaned AS (
    SELECT NULLIF("pdno", '') AS "pdno",
           NULLIF("mitm", '') AS "mitm",
           "qrdr" AS "qrdr",
           "osta" AS "osta",
           NULLIF("cprj", '') AS "cprj",
           NULLIF("grid", '') AS "grid",
           "qdlv" AS "qdlv",
           "timestamp" AS "timestamp"
    FROM extracted
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY "pdno"
        ORDER BY "timestamp" DESC NULLS LAST, "mitm" DESC NULLS LAST, "qrdr" DESC NULLS LAST, "osta" DESC NULLS LAST, "cprj" DESC NULLS LAST, "grid" DESC NULLS LAST, "qdlv" DESC NULLS LAST
    ) AS rn
    FROM cleaned
)
SELECT "pdno", "mitm", "qrdr", "osta", "cprj", "grid", "qdlv", "timestamp"
FROM ranked
WHERE rn = 1
