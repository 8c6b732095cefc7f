-- Stock on hand per raw item and warehouse.
SELECT "item", "cwar", CAST(SUM("qhnd") AS DECIMAL(18,4)) AS quantity, COUNT(*) AS balance_rows,
       COALESCE(SUM("qhnd") < 0, false) AS negative
FROM whinr140
GROUP BY "item", "cwar"
