-- Every change of a sales order header with the period in which it was valid.
WITH cleaned AS (
    SELECT NULLIF("orno", '') AS "orno", NULLIF("corn_bg_BG", '') AS "corn_bg_BG", NULLIF("ccur", '') AS "ccur", NULLIF("ofbp", '') AS "ofbp", NULLIF("itbp", '') AS "itbp", NULLIF("stad", '') AS "stad", NULLIF("cdec", '') AS "cdec",
           "hdst", "oamt", "ddat", "odat", "timestamp"
    FROM tdsls400
    WHERE "timestamp" IS NOT NULL
),
versions AS (
    SELECT * FROM cleaned
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY "orno", "timestamp"
        ORDER BY "corn_bg_BG" DESC NULLS LAST, "ccur" DESC NULLS LAST, "ofbp" DESC NULLS LAST, "itbp" DESC NULLS LAST, "stad" DESC NULLS LAST, "cdec" DESC NULLS LAST, "hdst" DESC NULLS LAST, "oamt" DESC NULLS LAST, "ddat" DESC NULLS LAST, "odat" DESC NULLS LAST) = 1
),
compared AS (
    SELECT *, LAG({'corn_bg_BG': "corn_bg_BG", 'ccur': "ccur", 'ofbp': "ofbp", 'itbp': "itbp", 'stad': "stad", 'cdec': "cdec", 'hdst': "hdst", 'oamt': "oamt", 'ddat': "ddat", 'odat': "odat"})
                  OVER (PARTITION BY "orno" ORDER BY "timestamp") AS previous
    FROM versions
),
changes AS (
    SELECT * FROM compared
    WHERE previous IS NULL OR previous."corn_bg_BG" IS DISTINCT FROM "corn_bg_BG" OR previous."ccur" IS DISTINCT FROM "ccur" OR previous."ofbp" IS DISTINCT FROM "ofbp" OR previous."itbp" IS DISTINCT FROM "itbp" OR previous."stad" IS DISTINCT FROM "stad" OR previous."cdec" IS DISTINCT FROM "cdec" OR previous."hdst" IS DISTINCT FROM "hdst" OR previous."oamt" IS DISTINCT FROM "oamt" OR previous."ddat" IS DISTINCT FROM "ddat" OR previous."odat" IS DISTINCT FROM "odat"
)
SELECT "orno", "corn_bg_BG", "ccur", "ofbp", "itbp", "stad", "cdec", "hdst", "oamt", "ddat", "odat", "timestamp" AS valid_from,
       LEAD("timestamp") OVER w AS valid_to, LEAD("timestamp") OVER w IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY "orno" ORDER BY "timestamp")
