-- Main-warehouse stock dealt to open sales lines in order of planned delivery.
WITH hdr AS (
    SELECT * FROM tdsls400
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY "orno"
        ORDER BY "timestamp" DESC NULLS LAST, "corn_bg_BG" DESC NULLS LAST, "ccur" DESC NULLS LAST,
                 "ofbp" DESC NULLS LAST, "itbp" DESC NULLS LAST, "stad" DESC NULLS LAST,
                 "cdec" DESC NULLS LAST, "hdst" DESC NULLS LAST, "oamt" DESC NULLS LAST,
                 "ddat" DESC NULLS LAST, "odat" DESC NULLS LAST) = 1
),
lin AS (
    SELECT * FROM tdsls401
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY "orno", "pono"
        ORDER BY "timestamp" DESC NULLS LAST, "item" DESC NULLS LAST, "ofbp" DESC NULLS LAST,
                 "corn_bg_BG" DESC NULLS LAST, "ttyp" DESC NULLS LAST, "clyn" DESC NULLS LAST,
                 "oamt" DESC NULLS LAST, "pric" DESC NULLS LAST, "qoor" DESC NULLS LAST,
                 "qidl" DESC NULLS LAST, "ddta" DESC NULLS LAST, "odat" DESC NULLS LAST) = 1
),
open_lines AS (
    SELECT l."orno", l."pono", l."item", l."ddta", l."qoor" - l."qidl" AS open_quantity
    FROM lin l JOIN hdr h ON h."orno" = l."orno"
    WHERE l."qoor" > l."qidl" AND h."hdst" < 30
),
stock AS (SELECT "item", SUM("qhnd") AS stock FROM whinr140 WHERE "cwar" = '1' GROUP BY "item"),
asked AS (
    SELECT l.*, GREATEST(COALESCE(s.stock, 0), 0) AS stock,
           COALESCE(SUM(open_quantity) OVER (
               PARTITION BY l."item" ORDER BY "ddta" NULLS LAST, "orno", "pono"
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM open_lines l LEFT JOIN stock s ON s."item" = l."item"
),
dealt AS (SELECT *, LEAST(open_quantity, GREATEST(stock - before, 0)) AS allocated FROM asked)
SELECT "orno", "pono", "item", "ddta", CAST(open_quantity AS DECIMAL(18,4)) AS open_quantity,
       CAST(allocated AS DECIMAL(18,4)) AS allocated,
       CAST(open_quantity - allocated AS DECIMAL(18,4)) AS short_quantity
FROM dealt
