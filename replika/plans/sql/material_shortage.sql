-- Outstanding need of open orders per component against stock and open purchase supply.
WITH ranked_o AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY "pdno"
        ORDER BY "timestamp" DESC NULLS LAST, "mitm" DESC NULLS LAST, "cprj" DESC NULLS LAST,
                 "grid" DESC NULLS LAST, "rgrp" DESC NULLS LAST, "osta" DESC NULLS LAST,
                 "qrdr" DESC NULLS LAST, "qdlv" DESC NULLS LAST, "qoor" DESC NULLS LAST,
                 "cdld" DESC NULLS LAST, "rdld" DESC NULLS LAST
    ) AS rn
    FROM tisfc001
),
ord AS (SELECT * FROM ranked_o WHERE rn = 1),
need AS (
    SELECT "sitm" AS item, SUM("ques" - "qucs") AS need
    FROM ticst001
    WHERE "ques" - "qucs" > 0.01 AND "pdno" IN (SELECT "pdno" FROM ord WHERE "osta" <= 70)
    GROUP BY "sitm"
),
stock AS (SELECT "item", SUM("qhnd") AS stock FROM whinr140 GROUP BY "item"),
lines AS (
    SELECT DISTINCT * FROM tdpur401
),
supply AS (
    SELECT l."item",
           SUM(CASE WHEN l."cuqp" = i."cuni" THEN l."qoor" - l."qidl"
                    ELSE (l."qoor" - l."qidl") * f."conv" END) AS supply
    FROM lines l
    LEFT JOIN tcibd001 i ON i."item" = l."item"
    LEFT JOIN tcibd003 f ON f."item" = l."item" AND f."unit" = l."cuqp"
    WHERE l."qoor" > l."qidl" AND l."orno" IN (SELECT "orno" FROM tdpur400 WHERE "hdst" < 25)
    GROUP BY l."item"
)
SELECT n.item, CAST(n.need AS DECIMAL(18,4)) AS need,
       CAST(COALESCE(s.stock, 0) AS DECIMAL(18,4)) AS stock,
       CAST(COALESCE(p.supply, 0) AS DECIMAL(18,4)) AS supply,
       CAST(n.need - COALESCE(s.stock, 0) - COALESCE(p.supply, 0) AS DECIMAL(18,4)) AS shortage
FROM need n
LEFT JOIN stock s ON s."item" = n.item
LEFT JOIN supply p ON p."item" = n.item
