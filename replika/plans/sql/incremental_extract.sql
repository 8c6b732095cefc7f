-- Sales lines changed after 2023-01-01 00:00 with a planned delivery after 2020-01-01.
SELECT "oamt", "ofbp", "orno", "ddta", "item", "pric", "odat", "qoor", "timestamp", "corn_bg_BG",
       "pono", "ttyp", "clyn"
FROM tdsls401
WHERE "timestamp" > TIMESTAMP '2023-01-01 00:00:00'
  AND CAST("ddta" AS DATE) > DATE '2020-01-01'
