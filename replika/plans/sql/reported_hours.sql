-- Hours per production order operation over the latest version of each booking.
WITH ranked AS (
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
b AS (SELECT * FROM ranked WHERE rn = 1)
SELECT "orno", "opno",
       CAST(SUM("hrea") AS DECIMAL(18,4)) AS reported_hours,
       CAST(SUM("hrma") AS DECIMAL(18,4)) AS machine_hours,
       COUNT(*) AS bookings,
       MIN(CASE WHEN "stdt" <> TIMESTAMP '1970-01-01 00:00:00' THEN "stdt" END) AS first_start,
       MAX(CASE WHEN "endt" <> TIMESTAMP '1970-01-01 00:00:00' THEN "endt" END) AS last_end
FROM b
GROUP BY "orno", "opno"
