-- The newest purchase price of each sales line's item that was valid when the line was ordered.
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
prices AS (
    SELECT *, COALESCE("ddtb", "ddta") AS valid_from FROM tdpur401 WHERE COALESCE("ddtb", "ddta") IS NOT NULL
),
found AS (
    SELECT l."orno", l."pono", l."item", l."odat", l."pric" AS sales_price, p."orno" AS purchase_order,
           p."pono" AS purchase_line, p."otbp" AS supplier, p.valid_from, p."cuqp", p."pric" AS pric
    FROM lin l LEFT JOIN prices p ON p."item" = l."item" AND p.valid_from <= l."odat"
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY l."orno", l."pono"
        ORDER BY p.valid_from DESC NULLS LAST, p."orno" DESC, p."pono" DESC, p."otbp" DESC NULLS LAST,
                 p."cuqp" DESC NULLS LAST, p."pric" DESC NULLS LAST, p."qoor" DESC NULLS LAST,
                 p."qidl" DESC NULLS LAST, p."oamt" DESC NULLS LAST, p."ddta" DESC NULLS LAST,
                 p."ddtb" DESC NULLS LAST) = 1
)
SELECT x."orno", x."pono", x."item", x."odat", x.sales_price, h."ccur" AS sales_currency, x.purchase_order,
       x.purchase_line, x.supplier, x.valid_from, q."ccur" AS purchase_currency,
       CASE WHEN x."cuqp" = i."cuni" THEN CAST(x.pric AS DOUBLE)
            WHEN f."conv" > 0 THEN CAST(x.pric AS DOUBLE) / CAST(f."conv" AS DOUBLE) END AS purchase_price
FROM found x
LEFT JOIN hdr h ON h."orno" = x."orno"
LEFT JOIN tdpur400 q ON q."orno" = x.purchase_order
LEFT JOIN tcibd001 i ON i."item" = x."item"
LEFT JOIN tcibd003 f ON f."item" = x."item" AND f."unit" = x."cuqp"
