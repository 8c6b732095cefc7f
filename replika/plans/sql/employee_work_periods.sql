-- Overlapping or touching bookings of an employee merged into work periods.
WITH bookings AS (
    SELECT * FROM bptmm120
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY "sequencenumber"
        ORDER BY "timestamp" DESC NULLS LAST, "orno" DESC NULLS LAST, "opno" DESC NULLS LAST, "seqn" DESC NULLS LAST, "cprj" DESC NULLS LAST, "cuni" DESC NULLS LAST, "cwoc" DESC NULLS LAST, "emno" DESC NULLS LAST, "logn" DESC NULLS LAST, "mcno" DESC NULLS LAST, "tano" DESC NULLS LAST, "username" DESC NULLS LAST, "perc" DESC NULLS LAST, "hrea" DESC NULLS LAST, "hrma" DESC NULLS LAST, "stdt" DESC NULLS LAST, "endt" DESC NULLS LAST, "rgdt" DESC NULLS LAST, "trdt" DESC NULLS LAST) = 1
),
marked AS (
    SELECT *, "stdt" > MAX("endt") OVER (
        PARTITION BY "emno" ORDER BY "stdt", "endt" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
    FROM bookings WHERE "endt" > "stdt"
),
numbered AS (
    SELECT *, SUM(CASE WHEN opens THEN 1 ELSE 0 END) OVER (
        PARTITION BY "emno" ORDER BY "stdt", "endt" ROWS UNBOUNDED PRECEDING) AS period
    FROM marked
)
SELECT "emno", MIN("stdt") AS period_start, MAX("endt") AS period_end, COUNT(*) AS bookings,
       CAST(COALESCE(SUM("hrea"), 0) AS DECIMAL(18,4)) AS booked_hours,
       (epoch_us(MAX("endt")) - epoch_us(MIN("stdt"))) / 3.6e9 AS present_hours
FROM numbered GROUP BY "emno", period
