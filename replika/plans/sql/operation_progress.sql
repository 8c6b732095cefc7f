-- Open operations (latest version, status <= 5) with hours booked on them.
WITH ranked_b AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY "sequencenumber"
        ORDER BY "timestamp" DESC NULLS LAST, "hrea" DESC NULLS LAST, "orno" DESC NULLS LAST,
                 "opno" DESC NULLS LAST, "seqn" DESC NULLS LAST, "cprj" DESC NULLS LAST,
                 "cuni" DESC NULLS LAST, "cwoc" DESC NULLS LAST, "emno" DESC NULLS LAST,
                 "logn" DESC NULLS LAST, "mcno" DESC NULLS LAST, "tano" DESC NULLS LAST,
                 "username" DESC NULLS LAST, "perc" DESC NULLS LAST, "hrma" DESC NULLS LAST,
                 "stdt" DESC NULLS LAST, "endt" DESC NULLS LAST, "rgdt" DESC NULLS LAST,
                 "trdt" DESC NULLS LAST
    ) AS rn
    FROM bptmm120
),
b AS (SELECT * FROM ranked_b WHERE rn = 1),
ranked_op AS (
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
hours AS (
    SELECT "orno", "opno", SUM("hrea") AS h, COUNT(*) AS n FROM b GROUP BY "orno", "opno"
)
SELECT o."pdno", o."opno", o."cwoc", o."opst", o."rutm", o."qpli", o."qcmp",
       CAST(o."qpli" - o."qcmp" AS DECIMAL(18,4)) AS remaining_quantity,
       CAST(COALESCE(h.h, 0) AS DECIMAL(18,4)) AS booked_hours,
       COALESCE(h.n, 0) AS bookings
FROM ops o
LEFT JOIN hours h ON h."orno" = o."pdno" AND h."opno" = o."opno"
WHERE o."opst" <= 5
