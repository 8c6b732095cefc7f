-- Open purchase lines of open headers in a unit that differs from the stock unit and has no
-- conversion factor, per item and purchase unit.
SELECT l."item", l."cuqp", i."cuni", COUNT(*) AS lines,
       CAST(SUM(l."qoor" - l."qidl") AS DECIMAL(18,4)) AS open_quantity
FROM tdpur401 l
JOIN tcibd001 i ON i."item" = l."item"
WHERE l."qoor" > l."qidl"
  AND l."orno" IN (SELECT "orno" FROM tdpur400 WHERE "hdst" < 25)
  AND l."cuqp" IS DISTINCT FROM i."cuni"
  AND NOT EXISTS (
      SELECT 1 FROM tcibd003 f WHERE f."item" = l."item" AND f."unit" = l."cuqp" AND f."conv" IS NOT NULL
  )
GROUP BY l."item", l."cuqp", i."cuni"
