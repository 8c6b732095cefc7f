-- Operations with NULL move time and operator count replaced by 0.
SELECT "pdno", "opno", "refo", "opst", "cwoc", "mtyp", "tano", "rutm", "qpli", "qcmp",
       COALESCE("mvtm", 0) AS "mvtm", COALESCE("mopr", 0) AS "mopr", "prdt", "timestamp"
FROM tisfc010
