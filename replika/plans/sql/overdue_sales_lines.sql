-- Open sales lines (latest versions) planned before 2024-01-01, with days late.
WITH ranked_h AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY "orno"
        ORDER BY "timestamp" DESC NULLS LAST, "corn_bg_BG" DESC NULLS LAST, "ccur" DESC NULLS LAST,
                 "ofbp" DESC NULLS LAST, "itbp" DESC NULLS LAST, "stad" DESC NULLS LAST,
                 "cdec" DESC NULLS LAST, "hdst" DESC NULLS LAST, "oamt" DESC NULLS LAST,
                 "ddat" DESC NULLS LAST, "odat" DESC NULLS LAST
    ) AS rn
    FROM tdsls400
),
hdr AS (SELECT * FROM ranked_h WHERE rn = 1),
ranked_l AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY "orno", "pono"
        ORDER BY "timestamp" DESC NULLS LAST, "item" DESC NULLS LAST, "ofbp" DESC NULLS LAST,
                 "corn_bg_BG" DESC NULLS LAST, "ttyp" DESC NULLS LAST, "clyn" DESC NULLS LAST,
                 "oamt" DESC NULLS LAST, "pric" DESC NULLS LAST, "qoor" DESC NULLS LAST,
                 "qidl" DESC NULLS LAST, "ddta" DESC NULLS LAST, "odat" DESC NULLS LAST
    ) AS rn
    FROM tdsls401
),
lin AS (SELECT * FROM ranked_l WHERE rn = 1),
open_lines AS (
    SELECT l.*, h."ofbp" AS h_ofbp, h."ccur" AS h_ccur
    FROM lin l JOIN hdr h ON h."orno" = l."orno"
    WHERE l."qoor" > l."qidl" AND h."hdst" < 30
)
SELECT "orno", "pono", "item", h_ofbp AS ofbp, "ddta",
       CAST("qoor" - "qidl" AS DECIMAL(18,4)) AS open_quantity,
       CAST(date_diff('day', CAST("ddta" AS DATE), DATE '2024-01-01') AS INTEGER) AS days_late
FROM open_lines
WHERE "ddta" < TIMESTAMP '2024-01-01 00:00:00'
