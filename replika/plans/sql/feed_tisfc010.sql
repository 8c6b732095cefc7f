-- Shop-floor operations of SFC orders planned from 2024 on, after one run.
WITH extracted AS (
    SELECT "opno", "refo", "opst", "cwoc", "rutm", "mtyp", "pdno", "qpli", "qcmp", "timestamp"
    FROM "tisfc010"
    WHERE "timestamp" > TIMESTAMP '1970-01-01 00:00:00'
      AND starts_with("pdno", 'SFC') AND CAST("prdt" AS DATE) > DATE '2023-12-31'
),
cleaned AS (
    SELECT "opno" AS "opno",
           NULLIF("refo", '') AS "refo",
           "opst" AS "opst",
           NULLIF("cwoc", '') AS "cwoc",
           "rutm" AS "rutm",
           NULLIF("mtyp", '') AS "mtyp",
           NULLIF("pdno", '') AS "pdno",
           "qpli" AS "qpli",
           "qcmp" AS "qcmp",
           "timestamp" AS "timestamp"
    FROM extracted
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY "pdno", "opno"
        ORDER BY "timestamp" DESC NULLS LAST, "refo" DESC NULLS LAST, "opst" DESC NULLS LAST, "cwoc" DESC NULLS LAST, "rutm" DESC NULLS LAST, "mtyp" DESC NULLS LAST, "qpli" DESC NULLS LAST, "qcmp" DESC NULLS LAST
    ) AS rn
    FROM cleaned
)
SELECT "opno", "refo", "opst", "cwoc", "rutm", "mtyp", "pdno", "qpli", "qcmp", "timestamp"
FROM ranked
WHERE rn = 1
