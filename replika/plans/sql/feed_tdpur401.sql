-- Copy of purchase order lines, repeats kept.
WITH extracted AS (
    SELECT "item", "ddta", "pric", "qidl", "orno", "otbp", "pono"
    FROM "tdpur401"
),
cleaned AS (
    SELECT NULLIF("item", '') AS "item",
           "ddta" AS "ddta",
           "pric" AS "pric",
           "qidl" AS "qidl",
           NULLIF("orno", '') AS "orno",
           NULLIF("otbp", '') AS "otbp",
           "pono" AS "pono"
    FROM extracted
)
SELECT * FROM cleaned
