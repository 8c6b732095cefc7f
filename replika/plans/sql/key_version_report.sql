-- Keys with versions, exact repeats, ties at the latest change time and NULL-only keys.
SELECT 'tdsls400' AS "table",
       CAST(COUNT(*) AS BIGINT) AS keys,
       CAST(COUNT(*) FILTER (WHERE distinct_rows > 1) AS BIGINT) AS versioned_keys,
       CAST(COALESCE(SUM(stored_rows - distinct_rows), 0) AS BIGINT) AS repeat_rows,
       CAST(COUNT(*) FILTER (WHERE top_variants >= 2) AS BIGINT) AS tied_keys,
       CAST(COUNT(*) FILTER (WHERE max_ts IS NULL) AS BIGINT) AS null_only_keys
FROM (
    SELECT "orno", SUM(variants) AS distinct_rows, SUM(stored) AS stored_rows,
           MAX("timestamp") AS max_ts, arg_max(variants, "timestamp") AS top_variants
    FROM (
        SELECT "orno", "timestamp", COUNT(*) AS variants, SUM(copies) AS stored
        FROM (SELECT *, COUNT(*) AS copies FROM tdsls400 GROUP BY ALL)
        GROUP BY "orno", "timestamp"
    )
    GROUP BY "orno"
)
UNION ALL
SELECT 'tdsls401' AS "table",
       CAST(COUNT(*) AS BIGINT) AS keys,
       CAST(COUNT(*) FILTER (WHERE distinct_rows > 1) AS BIGINT) AS versioned_keys,
       CAST(COALESCE(SUM(stored_rows - distinct_rows), 0) AS BIGINT) AS repeat_rows,
       CAST(COUNT(*) FILTER (WHERE top_variants >= 2) AS BIGINT) AS tied_keys,
       CAST(COUNT(*) FILTER (WHERE max_ts IS NULL) AS BIGINT) AS null_only_keys
FROM (
    SELECT "orno", "pono", SUM(variants) AS distinct_rows, SUM(stored) AS stored_rows,
           MAX("timestamp") AS max_ts, arg_max(variants, "timestamp") AS top_variants
    FROM (
        SELECT "orno", "pono", "timestamp", COUNT(*) AS variants, SUM(copies) AS stored
        FROM (SELECT *, COUNT(*) AS copies FROM tdsls401 GROUP BY ALL)
        GROUP BY "orno", "pono", "timestamp"
    )
    GROUP BY "orno", "pono"
)
UNION ALL
SELECT 'tisfc001' AS "table",
       CAST(COUNT(*) AS BIGINT) AS keys,
       CAST(COUNT(*) FILTER (WHERE distinct_rows > 1) AS BIGINT) AS versioned_keys,
       CAST(COALESCE(SUM(stored_rows - distinct_rows), 0) AS BIGINT) AS repeat_rows,
       CAST(COUNT(*) FILTER (WHERE top_variants >= 2) AS BIGINT) AS tied_keys,
       CAST(COUNT(*) FILTER (WHERE max_ts IS NULL) AS BIGINT) AS null_only_keys
FROM (
    SELECT "pdno", SUM(variants) AS distinct_rows, SUM(stored) AS stored_rows,
           MAX("timestamp") AS max_ts, arg_max(variants, "timestamp") AS top_variants
    FROM (
        SELECT "pdno", "timestamp", COUNT(*) AS variants, SUM(copies) AS stored
        FROM (SELECT *, COUNT(*) AS copies FROM tisfc001 GROUP BY ALL)
        GROUP BY "pdno", "timestamp"
    )
    GROUP BY "pdno"
)
UNION ALL
SELECT 'tisfc010' AS "table",
       CAST(COUNT(*) AS BIGINT) AS keys,
       CAST(COUNT(*) FILTER (WHERE distinct_rows > 1) AS BIGINT) AS versioned_keys,
       CAST(COALESCE(SUM(stored_rows - distinct_rows), 0) AS BIGINT) AS repeat_rows,
       CAST(COUNT(*) FILTER (WHERE top_variants >= 2) AS BIGINT) AS tied_keys,
       CAST(COUNT(*) FILTER (WHERE max_ts IS NULL) AS BIGINT) AS null_only_keys
FROM (
    SELECT "pdno", "opno", SUM(variants) AS distinct_rows, SUM(stored) AS stored_rows,
           MAX("timestamp") AS max_ts, arg_max(variants, "timestamp") AS top_variants
    FROM (
        SELECT "pdno", "opno", "timestamp", COUNT(*) AS variants, SUM(copies) AS stored
        FROM (SELECT *, COUNT(*) AS copies FROM tisfc010 GROUP BY ALL)
        GROUP BY "pdno", "opno", "timestamp"
    )
    GROUP BY "pdno", "opno"
)
UNION ALL
SELECT 'bptmm120' AS "table",
       CAST(COUNT(*) AS BIGINT) AS keys,
       CAST(COUNT(*) FILTER (WHERE distinct_rows > 1) AS BIGINT) AS versioned_keys,
       CAST(COALESCE(SUM(stored_rows - distinct_rows), 0) AS BIGINT) AS repeat_rows,
       CAST(COUNT(*) FILTER (WHERE top_variants >= 2) AS BIGINT) AS tied_keys,
       CAST(COUNT(*) FILTER (WHERE max_ts IS NULL) AS BIGINT) AS null_only_keys
FROM (
    SELECT "sequencenumber", SUM(variants) AS distinct_rows, SUM(stored) AS stored_rows,
           MAX("timestamp") AS max_ts, arg_max(variants, "timestamp") AS top_variants
    FROM (
        SELECT "sequencenumber", "timestamp", COUNT(*) AS variants, SUM(copies) AS stored
        FROM (SELECT *, COUNT(*) AS copies FROM bptmm120 GROUP BY ALL)
        GROUP BY "sequencenumber", "timestamp"
    )
    GROUP BY "sequencenumber"
)
