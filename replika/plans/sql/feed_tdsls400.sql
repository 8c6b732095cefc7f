-- Sales order headers after one run against an empty replica.
WITH extracted AS (
    SELECT "orno", "ddat", "corn_bg_BG", "oamt", "ccur", "ofbp", "odat", "hdst", "itbp", "stad", "cdec", "timestamp"
    FROM "tdsls400"
    WHERE "timestamp" > TIMESTAMP '1970-01-01 00:00:00'
      AND CAST("ddat" AS DATE) > DATE '2020-01-01'
),
cleaned AS (
    SELECT NULLIF("orno", '') AS "orno",
           "ddat" AS "ddat",
           NULLIF("corn_bg_BG", '') AS "corn_bg_BG",
           "oamt" AS "oamt",
           NULLIF("ccur", '') AS "ccur",
           NULLIF("ofbp", '') AS "ofbp",
           "odat" AS "odat",
           "hdst" AS "hdst",
           NULLIF("itbp", '') AS "itbp",
           NULLIF("stad", '') AS "stad",
           NULLIF("cdec", '') AS "cdec",
           "timestamp" AS "timestamp"
    FROM extracted
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY "orno"
        ORDER BY "timestamp" DESC NULLS LAST, "ddat" DESC NULLS LAST, "corn_bg_BG" DESC NULLS LAST, "oamt" DESC NULLS LAST, "ccur" DESC NULLS LAST, "ofbp" DESC NULLS LAST, "odat" DESC NULLS LAST, "hdst" DESC NULLS LAST, "itbp" DESC NULLS LAST, "stad" DESC NULLS LAST, "cdec" DESC NULLS LAST
    ) AS rn
    FROM cleaned
)
SELECT "orno", "ddat", "corn_bg_BG", "oamt", "ccur", "ofbp", "odat", "hdst", "itbp", "stad", "cdec", "timestamp"
FROM ranked
WHERE rn = 1
