-- Weekly load, capacity and carried-over work of each work centre as of 2024-01-01, week by week.
WITH RECURSIVE ord AS (
    SELECT * FROM tisfc001
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY "pdno"
        ORDER BY "timestamp" DESC NULLS LAST, "mitm" DESC NULLS LAST, "cprj" DESC NULLS LAST,
                 "grid" DESC NULLS LAST, "rgrp" DESC NULLS LAST, "osta" DESC NULLS LAST,
                 "qrdr" DESC NULLS LAST, "qdlv" DESC NULLS LAST, "qoor" DESC NULLS LAST,
                 "cdld" DESC NULLS LAST, "rdld" DESC NULLS LAST) = 1
),
ops AS (
    SELECT * FROM tisfc010
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY "pdno", "opno" ORDER BY "timestamp" DESC NULLS LAST, "refo" DESC NULLS LAST, "opst" DESC NULLS LAST, "cwoc" DESC NULLS LAST, "mtyp" DESC NULLS LAST, "tano" DESC NULLS LAST, "rutm" DESC NULLS LAST, "qpli" DESC NULLS LAST, "qcmp" DESC NULLS LAST, "mvtm" DESC NULLS LAST, "mopr" DESC NULLS LAST, "prdt" DESC NULLS LAST) = 1
),
dated AS (
    SELECT w."cwoc", COALESCE(w."rutm", 0) AS rutm,
           CASE WHEN o."cdld" = TIMESTAMP '1970-01-01' THEN o."rdld" ELSE o."cdld" END
           - to_microseconds(CAST(ROUND(SUM(COALESCE(w."rutm", 0) + COALESCE(w."mvtm", 0) * 60)
               OVER (PARTITION BY w."pdno" ORDER BY w."opno" DESC) * 60000000) AS BIGINT)) AS start
    FROM ops w JOIN ord o ON o."pdno" = w."pdno"
    WHERE w."opst" <= 5 AND o."osta" <= 70
),
load AS (
    SELECT "cwoc", GREATEST(COALESCE(CAST(date_trunc('week', start) AS DATE), DATE '2024-01-01'), DATE '2024-01-01') AS week,
           COUNT(*) AS operations, SUM(rutm) AS minutes
    FROM dated GROUP BY 1, 2
),
bookings AS (
    SELECT * FROM bptmm120
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY "sequencenumber" ORDER BY "timestamp" DESC NULLS LAST, "hrea" DESC NULLS LAST,
                 "cwoc" DESC NULLS LAST, "emno" DESC NULLS LAST, "hrma" DESC NULLS LAST, "trdt" DESC NULLS LAST) = 1
),
capacity AS (
    SELECT "cwoc", SUM("hrea") AS hours FROM bookings
    WHERE "trdt" < TIMESTAMP '2024-01-01' AND "trdt" >= TIMESTAMP '2024-01-01' - INTERVAL 364 DAY
    GROUP BY "cwoc"
),
weeks AS (
    SELECT "cwoc", CAST(UNNEST(generate_series(DATE '2024-01-01', MAX(week), INTERVAL 7 DAY)) AS DATE) AS week
    FROM load GROUP BY "cwoc"
),
plan AS (
    SELECT w."cwoc", w.week, COALESCE(l.operations, 0) AS operations, COALESCE(l.minutes, 0) AS minutes,
           COALESCE(c.hours, 0) AS hours
    FROM weeks w
    LEFT JOIN load l ON l."cwoc" IS NOT DISTINCT FROM w."cwoc" AND l.week = w.week
    LEFT JOIN capacity c ON c."cwoc" IS NOT DISTINCT FROM w."cwoc"
),
carried AS (
    SELECT *, GREATEST(minutes * 52 - hours * 60, 0) AS backlog FROM plan WHERE week = DATE '2024-01-01'
    UNION ALL
    SELECT p.*, GREATEST(c.backlog + p.minutes * 52 - p.hours * 60, 0)
    FROM carried c JOIN plan p ON p."cwoc" IS NOT DISTINCT FROM c."cwoc" AND p.week = c.week + 7
)
SELECT "cwoc", week, operations, CAST(minutes AS DOUBLE) / 60 AS load_hours,
       CAST(hours AS DOUBLE) / 52 AS capacity_hours, CAST(backlog AS DOUBLE) / (60 * 52) AS backlog_hours
FROM carried
