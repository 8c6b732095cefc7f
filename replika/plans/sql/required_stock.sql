-- Positive stock per warehouse of components still needed by orders with an operation at status <= 50.
WITH needed AS (
    SELECT m.sitm
    FROM ticst001 m
    WHERE m.ques - m.qucs > 0.01
      AND m.pdno IN (SELECT pdno FROM tisfc010 WHERE opst <= 50)
)
SELECT NULLIF(ltrim(s.item), '') AS PartNo,
       NULLIF(i.dsca_bg_BG, '') AS Product,
       CAST(SUM(s.qhnd) AS DECIMAL(18,4)) AS Quantity,
       NULLIF(s.cwar, '') AS Warehouse
FROM whinr140 s
JOIN tcibd001 i ON i.item = s.item
WHERE s.qhnd > 0 AND s.item IN (SELECT sitm FROM needed)
GROUP BY s.item, i.dsca_bg_BG, s.cwar
