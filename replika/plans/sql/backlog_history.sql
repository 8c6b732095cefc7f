-- Open sales backlog per currency at the start of every month, by the versions known before it.
WITH changes AS (
    SELECT "timestamp" FROM tdsls400 UNION ALL SELECT "timestamp" FROM tdsls401
),
months AS (
    SELECT UNNEST(generate_series(date_trunc('month', MIN("timestamp")) + INTERVAL 1 MONTH,
                                  date_trunc('month', MAX("timestamp")) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS month
    FROM changes
),
orders AS (
    SELECT m.month, o.* FROM months m JOIN tdsls400 o ON o."timestamp" < m.month
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY m.month, "orno" ORDER BY "timestamp" DESC, "corn_bg_BG" DESC NULLS LAST, "ccur" DESC NULLS LAST, "ofbp" DESC NULLS LAST, "itbp" DESC NULLS LAST, "stad" DESC NULLS LAST, "cdec" DESC NULLS LAST, "hdst" DESC NULLS LAST, "oamt" DESC NULLS LAST, "ddat" DESC NULLS LAST, "odat" DESC NULLS LAST) = 1
),
lines AS (
    SELECT m.month, l.* FROM months m JOIN tdsls401 l ON l."timestamp" < m.month
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY m.month, "orno", "pono" ORDER BY "timestamp" DESC, "item" DESC NULLS LAST, "ofbp" DESC NULLS LAST, "corn_bg_BG" DESC NULLS LAST, "ttyp" DESC NULLS LAST, "clyn" DESC NULLS LAST, "oamt" DESC NULLS LAST, "pric" DESC NULLS LAST, "qoor" DESC NULLS LAST, "qidl" DESC NULLS LAST, "ddta" DESC NULLS LAST, "odat" DESC NULLS LAST) = 1
)
SELECT CAST(l.month AS DATE) AS month, o."ccur", COUNT(DISTINCT l."orno") AS orders, COUNT(*) AS open_lines,
       CAST(SUM(l."qoor" - l."qidl") AS DECIMAL(18,4)) AS open_quantity,
       CAST(SUM((l."qoor" - l."qidl") * COALESCE(l."pric", 0)) AS DECIMAL(38,8)) AS open_value
FROM lines l JOIN orders o ON o.month = l.month AND o."orno" = l."orno"
WHERE l."qoor" > l."qidl" AND o."hdst" < 30
GROUP BY l.month, o."ccur"
