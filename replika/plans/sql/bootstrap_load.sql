-- Production orders bootstrapped into an empty replica: the latest row per order.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY "pdno"
        ORDER BY "timestamp" DESC NULLS LAST, "mitm" DESC NULLS LAST, "cprj" DESC NULLS LAST,
                 "grid" DESC NULLS LAST, "rgrp" DESC NULLS LAST, "osta" DESC NULLS LAST,
                 "qrdr" DESC NULLS LAST, "qdlv" DESC NULLS LAST, "qoor" DESC NULLS LAST,
                 "cdld" DESC NULLS LAST, "rdld" DESC NULLS LAST
    ) AS rn
    FROM tisfc001
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
