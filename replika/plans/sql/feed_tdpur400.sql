-- Purchase order headers after one full read.
WITH extracted AS (
    SELECT "hdst", "orno", "ccur"
    FROM "tdpur400"
),
cleaned AS (
    SELECT "hdst" AS "hdst",
           NULLIF("orno", '') AS "orno",
           NULLIF("ccur", '') AS "ccur"
    FROM extracted
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY "orno"
        ORDER BY "hdst" DESC NULLS LAST, "ccur" DESC NULLS LAST
    ) AS rn
    FROM cleaned
)
SELECT "hdst", "orno", "ccur"
FROM ranked
WHERE rn = 1
