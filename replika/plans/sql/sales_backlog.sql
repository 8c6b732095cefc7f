-- Undelivered sales order lines with customer, product and main-warehouse stock.
WITH lines AS (
    SELECT orno, pono, item, pric,
           MIN(ddta) AS ddta, MIN(qoor) AS qoor, SUM(qidl) AS qidl
    FROM tdsls401
    GROUP BY orno, pono, item, pric
),
stock AS (
    SELECT item, SUM(qhnd) AS stock
    FROM whinr140
    WHERE cwar = '1' AND NOT starts_with(item, ' ')
    GROUP BY item
)
SELECT NULLIF(h.orno, '') AS OrderNo,
       l.pono AS PoNo,
       NULLIF(b.nama_bg_BG, '') AS Customer,
       h.ddat AS SalesDueDate,
       l.ddta AS DueDate,
       NULLIF(ltrim(l.item), '') AS PartNo,
       CAST(l.qoor - l.qidl AS DECIMAL(18,4)) AS Quantity,
       CAST(s.stock AS DECIMAL(18,4)) AS Stock,
       NULLIF(i.dsca_bg_BG, '') AS Product,
       h.hdst AS Status,
       NULLIF(h.ccur, '') AS Currency,
       l.pric AS Amount
FROM tdsls400 h
JOIN tccom100 b ON b.bpid = h.ofbp
JOIN lines l ON l.orno = h.orno
JOIN tcibd001 i ON i.item = l.item
LEFT JOIN stock s ON s.item = l.item
WHERE h.hdst < 30
  AND l.qoor > l.qidl
  AND NOT starts_with(ltrim(l.item), '3')
  AND NOT starts_with(ltrim(l.item), '6')
