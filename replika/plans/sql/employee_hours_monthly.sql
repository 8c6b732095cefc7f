-- Hours per employee and calendar month over the latest version of each booking.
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
b AS (SELECT * FROM ranked_b WHERE rn = 1)
SELECT "emno", CAST(date_trunc('month', "trdt") AS DATE) AS month,
       CAST(COALESCE(SUM("hrea"), 0) AS DECIMAL(18,4)) AS hours,
       COUNT(*) AS bookings, COUNT(DISTINCT "orno") AS orders,
       COUNT(DISTINCT "cwoc") AS work_centres
FROM b
GROUP BY "emno", CAST(date_trunc('month', "trdt") AS DATE)
