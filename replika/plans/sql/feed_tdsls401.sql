-- Sales order lines after one run against an empty replica.
WITH extracted AS (
    SELECT "oamt", "ofbp", "orno", "ddta", "item", "pric", "odat", "qoor", "timestamp", "corn_bg_BG", "pono", "ttyp", "clyn"
    FROM "tdsls401"
    WHERE "timestamp" > TIMESTAMP '1970-01-01 00:00:00'
      AND CAST("ddta" AS DATE) > DATE '2020-01-01'
),
cleaned AS (
    SELECT "oamt" AS "oamt",
           NULLIF("ofbp", '') AS "ofbp",
           NULLIF("orno", '') AS "orno",
           "ddta" AS "ddta",
           NULLIF("item", '') AS "item",
           "pric" AS "pric",
           "odat" AS "odat",
           "qoor" AS "qoor",
           "timestamp" AS "timestamp",
           NULLIF("corn_bg_BG", '') AS "corn_bg_BG",
           "pono" AS "pono",
           NULLIF("ttyp", '') AS "ttyp",
           "clyn" AS "clyn"
    FROM extracted
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY "orno", "pono"
        ORDER BY "timestamp" DESC NULLS LAST, "oamt" DESC NULLS LAST, "ofbp" DESC NULLS LAST, "ddta" DESC NULLS LAST, "item" DESC NULLS LAST, "pric" DESC NULLS LAST, "odat" DESC NULLS LAST, "qoor" DESC NULLS LAST, "corn_bg_BG" DESC NULLS LAST, "ttyp" DESC NULLS LAST, "clyn" DESC NULLS LAST
    ) AS rn
    FROM cleaned
)
SELECT "oamt", "ofbp", "orno", "ddta", "item", "pric", "odat", "qoor", "timestamp", "corn_bg_BG", "pono", "ttyp", "clyn"
FROM ranked
WHERE rn = 1
