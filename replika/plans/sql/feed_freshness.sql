-- Rows, keys, NULL change times and lag behind 2024-01-01 per versioned table.
SELECT 'tdsls400' AS "table", CAST(COUNT(*) AS BIGINT) AS source_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT "orno" FROM tdsls400)) AS keys,
       CAST(COUNT(*) FILTER (WHERE "timestamp" IS NULL) AS BIGINT) AS null_timestamps,
       MAX("timestamp") AS max_timestamp,
       CAST(floor(date_diff('microsecond', MAX("timestamp"), TIMESTAMP '2024-01-01 00:00:00') / 3600000000.0) AS BIGINT) AS hours_behind
FROM tdsls400
UNION ALL
SELECT 'tdsls401' AS "table", CAST(COUNT(*) AS BIGINT) AS source_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT "orno", "pono" FROM tdsls401)) AS keys,
       CAST(COUNT(*) FILTER (WHERE "timestamp" IS NULL) AS BIGINT) AS null_timestamps,
       MAX("timestamp") AS max_timestamp,
       CAST(floor(date_diff('microsecond', MAX("timestamp"), TIMESTAMP '2024-01-01 00:00:00') / 3600000000.0) AS BIGINT) AS hours_behind
FROM tdsls401
UNION ALL
SELECT 'tisfc001' AS "table", CAST(COUNT(*) AS BIGINT) AS source_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT "pdno" FROM tisfc001)) AS keys,
       CAST(COUNT(*) FILTER (WHERE "timestamp" IS NULL) AS BIGINT) AS null_timestamps,
       MAX("timestamp") AS max_timestamp,
       CAST(floor(date_diff('microsecond', MAX("timestamp"), TIMESTAMP '2024-01-01 00:00:00') / 3600000000.0) AS BIGINT) AS hours_behind
FROM tisfc001
UNION ALL
SELECT 'tisfc010' AS "table", CAST(COUNT(*) AS BIGINT) AS source_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT "pdno", "opno" FROM tisfc010)) AS keys,
       CAST(COUNT(*) FILTER (WHERE "timestamp" IS NULL) AS BIGINT) AS null_timestamps,
       MAX("timestamp") AS max_timestamp,
       CAST(floor(date_diff('microsecond', MAX("timestamp"), TIMESTAMP '2024-01-01 00:00:00') / 3600000000.0) AS BIGINT) AS hours_behind
FROM tisfc010
UNION ALL
SELECT 'bptmm120' AS "table", CAST(COUNT(*) AS BIGINT) AS source_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT "sequencenumber" FROM bptmm120)) AS keys,
       CAST(COUNT(*) FILTER (WHERE "timestamp" IS NULL) AS BIGINT) AS null_timestamps,
       MAX("timestamp") AS max_timestamp,
       CAST(floor(date_diff('microsecond', MAX("timestamp"), TIMESTAMP '2024-01-01 00:00:00') / 3600000000.0) AS BIGINT) AS hours_behind
FROM bptmm120
