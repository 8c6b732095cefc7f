-- Stock rows after cleaning, with blank item and warehouse codes restored as empty text.
SELECT COALESCE(NULLIF("item", ''), '') AS "item", COALESCE(NULLIF("cwar", ''), '') AS "cwar", "qhnd"
FROM whinr140
