-- Item master after one full read into an empty replica.
WITH extracted AS (
    SELECT "cdf_bcod", "item", "dsca_bg_BG", "cdf_adal_bg_BG", "cuni", "wght", "citg", "cdf_quad"
    FROM "tcibd001"
),
cleaned AS (
    SELECT NULLIF("cdf_bcod", '') AS "cdf_bcod",
           NULLIF("item", '') AS "item",
           NULLIF("dsca_bg_BG", '') AS "dsca_bg_BG",
           NULLIF("cdf_adal_bg_BG", '') AS "cdf_adal_bg_BG",
           NULLIF("cuni", '') AS "cuni",
           "wght" AS "wght",
           NULLIF("citg", '') AS "citg",
           "cdf_quad" AS "cdf_quad"
    FROM extracted
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY "item"
        ORDER BY "cdf_bcod" DESC NULLS LAST, "dsca_bg_BG" DESC NULLS LAST, "cdf_adal_bg_BG" DESC NULLS LAST, "cuni" DESC NULLS LAST, "wght" DESC NULLS LAST, "citg" DESC NULLS LAST, "cdf_quad" DESC NULLS LAST
    ) AS rn
    FROM cleaned
)
SELECT "cdf_bcod", "item", "dsca_bg_BG", "cdf_adal_bg_BG", "cuni", "wght", "citg", "cdf_quad"
FROM ranked
WHERE rn = 1
