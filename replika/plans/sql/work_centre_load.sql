-- Remaining work per work centre over open operations of open production orders.
WITH ranked_op AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY "pdno", "opno"
        ORDER BY "timestamp" DESC NULLS LAST, "refo" DESC NULLS LAST, "opst" DESC NULLS LAST,
                 "cwoc" DESC NULLS LAST, "mtyp" DESC NULLS LAST, "tano" DESC NULLS LAST,
                 "rutm" DESC NULLS LAST, "qpli" DESC NULLS LAST, "qcmp" DESC NULLS LAST,
                 "mvtm" DESC NULLS LAST, "mopr" DESC NULLS LAST, "prdt" DESC NULLS LAST
    ) AS rn
    FROM tisfc010
),
ops AS (SELECT * FROM ranked_op WHERE rn = 1),
ranked_o AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY "pdno"
        ORDER BY "timestamp" DESC NULLS LAST, "mitm" DESC NULLS LAST, "cprj" DESC NULLS LAST,
                 "grid" DESC NULLS LAST, "rgrp" DESC NULLS LAST, "osta" DESC NULLS LAST,
                 "qrdr" DESC NULLS LAST, "qdlv" DESC NULLS LAST, "qoor" DESC NULLS LAST,
                 "cdld" DESC NULLS LAST, "rdld" DESC NULLS LAST
    ) AS rn
    FROM tisfc001
),
ord AS (SELECT * FROM ranked_o WHERE rn = 1)
SELECT op."cwoc", COUNT(*) AS operations, COUNT(DISTINCT op."pdno") AS orders,
       CAST(COALESCE(SUM(op."rutm"), 0) AS DECIMAL(18,4)) AS remaining_time,
       CAST(COALESCE(SUM(op."qpli"), 0) AS DECIMAL(18,4)) AS planned_quantity
FROM ops op
WHERE op."opst" <= 5 AND op."pdno" IN (SELECT "pdno" FROM ord WHERE "osta" <= 70)
GROUP BY op."cwoc"
