-- Labour bookings with booking times moved 3 hours later, after one run.
WITH extracted AS (
    SELECT "cprj", "cuni", "cwoc", "emno", "endt", "hrea", "hrma", "logn", "mcno", "opno", "orno", "perc", "rgdt", "seqn", "sequencenumber", "stdt", "tano", "timestamp", "trdt", "username"
    FROM "bptmm120"
    WHERE "timestamp" > TIMESTAMP '1970-01-01 00:00:00'
),
cleaned AS (
    SELECT NULLIF("cprj", '') AS "cprj",
           NULLIF("cuni", '') AS "cuni",
           NULLIF("cwoc", '') AS "cwoc",
           NULLIF("emno", '') AS "emno",
           "endt" + INTERVAL 3 HOUR AS "endt",
           "hrea" AS "hrea",
           "hrma" AS "hrma",
           NULLIF("logn", '') AS "logn",
           NULLIF("mcno", '') AS "mcno",
           "opno" AS "opno",
           NULLIF("orno", '') AS "orno",
           "perc" AS "perc",
           "rgdt" + INTERVAL 3 HOUR AS "rgdt",
           "seqn" AS "seqn",
           "sequencenumber" AS "sequencenumber",
           "stdt" + INTERVAL 3 HOUR AS "stdt",
           NULLIF("tano", '') AS "tano",
           "timestamp" AS "timestamp",
           "trdt" + INTERVAL 3 HOUR AS "trdt",
           NULLIF("username", '') AS "username"
    FROM extracted
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY "sequencenumber"
        ORDER BY "timestamp" DESC NULLS LAST, "cprj" DESC NULLS LAST, "cuni" DESC NULLS LAST, "cwoc" DESC NULLS LAST, "emno" DESC NULLS LAST, "endt" DESC NULLS LAST, "hrea" DESC NULLS LAST, "hrma" DESC NULLS LAST, "logn" DESC NULLS LAST, "mcno" DESC NULLS LAST, "opno" DESC NULLS LAST, "orno" DESC NULLS LAST, "perc" DESC NULLS LAST, "rgdt" DESC NULLS LAST, "seqn" DESC NULLS LAST, "stdt" DESC NULLS LAST, "tano" DESC NULLS LAST, "trdt" DESC NULLS LAST, "username" DESC NULLS LAST
    ) AS rn
    FROM cleaned
)
SELECT "cprj", "cuni", "cwoc", "emno", "endt", "hrea", "hrma", "logn", "mcno", "opno", "orno", "perc", "rgdt", "seqn", "sequencenumber", "stdt", "tano", "timestamp", "trdt", "username"
FROM ranked
WHERE rn = 1
