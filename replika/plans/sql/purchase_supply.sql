-- Open purchase lines of components needed by orders with an operation at status <= 5,
-- in stock units; the run time is fixed at 2024-01-01 00:00.
WITH needed AS (
    SELECT sitm FROM ticst001
    WHERE ques - qucs > 0.01
      AND pdno IN (SELECT pdno FROM tisfc010 WHERE opst <= 5)
)
SELECT NULLIF(substring(l.orno, 1, 10) || '_' || CAST(l.pono AS VARCHAR), '') AS OrderNo,
       NULLIF(ltrim(l.item), '') AS PartNo,
       NULLIF(i.dsca_bg_BG, '') AS Product,
       CAST(CASE WHEN l.cuqp = i.cuni THEN l.qoor - l.qidl
                 ELSE (l.qoor - l.qidl) * f.conv END AS DECIMAL(18,4)) AS Quantity,
       CASE WHEN l.ddtb < TIMESTAMP '2024-01-01 00:00:00' THEN TIMESTAMP '2024-01-01 00:00:00'
            ELSE l.ddtb END AS DeliveryDate,
       l.oamt AS Amount,
       NULLIF(h.ccur, '') AS Currency,
       h.hdst AS Status
FROM tdpur401 l
JOIN tdpur400 h ON h.orno = l.orno AND h.hdst < 25
JOIN tcibd001 i ON i.item = l.item
LEFT JOIN tcibd003 f ON f.item = l.item AND f.unit = l.cuqp
WHERE l.qoor > l.qidl
  AND l.item IN (SELECT sitm FROM needed)
