-- Distinct open purchase lines expected before 2024-01-01, with days late.
SELECT "orno", "pono", "item", "otbp", COALESCE("ddtb", "ddta") AS expected,
       CAST("qoor" - "qidl" AS DECIMAL(18,4)) AS open_quantity,
       CAST(date_diff('day', CAST(COALESCE("ddtb", "ddta") AS DATE), DATE '2024-01-01') AS INTEGER)
           AS days_late
FROM (SELECT DISTINCT * FROM tdpur401) l
WHERE "qoor" > "qidl"
  AND "orno" IN (SELECT "orno" FROM tdpur400 WHERE "hdst" < 25)
  AND COALESCE("ddtb", "ddta") < TIMESTAMP '2024-01-01 00:00:00'
