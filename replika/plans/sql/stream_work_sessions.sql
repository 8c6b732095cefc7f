-- Work sessions that ended more than 31 days before the latest change time.
WITH bookings AS (
    SELECT * FROM bptmm120 WHERE "endt" > "stdt" AND "timestamp" <= "stdt" + INTERVAL 30 DAY
),
marked AS (
    SELECT *, "stdt" > MAX("endt") OVER (
        PARTITION BY "emno" ORDER BY "stdt", "endt" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        + INTERVAL 30 MINUTE AS opens
    FROM bookings
),
numbered AS (
    SELECT *, SUM(CASE WHEN opens THEN 1 ELSE 0 END) OVER (
        PARTITION BY "emno" ORDER BY "stdt", "endt" ROWS UNBOUNDED PRECEDING) AS session
    FROM marked
),
versions AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY "emno", session, "sequencenumber" ORDER BY "timestamp" DESC, "hrea" DESC NULLS LAST) AS rn
    FROM numbered
)
SELECT "emno", MIN("stdt") AS session_start, MAX("endt") AS session_end,
       COUNT(DISTINCT "sequencenumber") AS bookings, COUNT(DISTINCT "orno") AS orders,
       CAST(COALESCE(SUM("hrea") FILTER (WHERE rn = 1), 0) AS DECIMAL(18,4)) AS hours
FROM versions GROUP BY "emno", session
HAVING MAX("endt") < (SELECT MAX("timestamp") FROM bptmm120) - INTERVAL 31 DAY
