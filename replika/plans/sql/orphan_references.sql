-- Codes referenced by child rows that no parent row holds.
SELECT 'tdsls401.orno -> tdsls400.orno' AS "check", "orno" AS code, COUNT(*) AS referencing_rows
FROM tdsls401
WHERE "orno" IS NOT NULL AND "orno" NOT IN (SELECT "orno" FROM tdsls400 WHERE "orno" IS NOT NULL)
GROUP BY "orno"
UNION ALL
SELECT 'tdsls401.item -> tcibd001.item' AS "check", "item" AS code, COUNT(*) AS referencing_rows
FROM tdsls401
WHERE "item" IS NOT NULL AND "item" NOT IN (SELECT "item" FROM tcibd001 WHERE "item" IS NOT NULL)
GROUP BY "item"
UNION ALL
SELECT 'tdsls400.ofbp -> tccom100.bpid' AS "check", "ofbp" AS code, COUNT(*) AS referencing_rows
FROM tdsls400
WHERE "ofbp" IS NOT NULL AND "ofbp" NOT IN (SELECT "bpid" FROM tccom100 WHERE "bpid" IS NOT NULL)
GROUP BY "ofbp"
UNION ALL
SELECT 'tisfc001.mitm -> tcibd001.item' AS "check", "mitm" AS code, COUNT(*) AS referencing_rows
FROM tisfc001
WHERE "mitm" IS NOT NULL AND "mitm" NOT IN (SELECT "item" FROM tcibd001 WHERE "item" IS NOT NULL)
GROUP BY "mitm"
UNION ALL
SELECT 'ticst001.pdno -> tisfc001.pdno' AS "check", "pdno" AS code, COUNT(*) AS referencing_rows
FROM ticst001
WHERE "pdno" IS NOT NULL AND "pdno" NOT IN (SELECT "pdno" FROM tisfc001 WHERE "pdno" IS NOT NULL)
GROUP BY "pdno"
UNION ALL
SELECT 'ticst001.sitm -> tcibd001.item' AS "check", "sitm" AS code, COUNT(*) AS referencing_rows
FROM ticst001
WHERE "sitm" IS NOT NULL AND "sitm" NOT IN (SELECT "item" FROM tcibd001 WHERE "item" IS NOT NULL)
GROUP BY "sitm"
UNION ALL
SELECT 'tdpur401.orno -> tdpur400.orno' AS "check", "orno" AS code, COUNT(*) AS referencing_rows
FROM tdpur401
WHERE "orno" IS NOT NULL AND "orno" NOT IN (SELECT "orno" FROM tdpur400 WHERE "orno" IS NOT NULL)
GROUP BY "orno"
UNION ALL
SELECT 'tdpur401.item -> tcibd001.item' AS "check", "item" AS code, COUNT(*) AS referencing_rows
FROM tdpur401
WHERE "item" IS NOT NULL AND "item" NOT IN (SELECT "item" FROM tcibd001 WHERE "item" IS NOT NULL)
GROUP BY "item"
UNION ALL
SELECT 'tdpur400.otbp -> tccom100.bpid' AS "check", "otbp" AS code, COUNT(*) AS referencing_rows
FROM tdpur400
WHERE "otbp" IS NOT NULL AND "otbp" NOT IN (SELECT "bpid" FROM tccom100 WHERE "bpid" IS NOT NULL)
GROUP BY "otbp"
UNION ALL
SELECT 'bptmm120.orno -> tisfc001.pdno' AS "check", "orno" AS code, COUNT(*) AS referencing_rows
FROM bptmm120
WHERE "orno" IS NOT NULL AND "orno" NOT IN (SELECT "pdno" FROM tisfc001 WHERE "pdno" IS NOT NULL)
GROUP BY "orno"
