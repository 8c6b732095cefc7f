-- Customer and supplier partners without tax accounts, after one full read.
WITH extracted AS (
    SELECT "nama_bg_BG", "bpid"
    FROM "tccom100"
    WHERE "nama_bg_BG" NOT LIKE '%TAX%' AND "bprl" IN ('2', '4')
),
cleaned AS (
    SELECT NULLIF("nama_bg_BG", '') AS "nama_bg_BG",
           NULLIF("bpid", '') AS "bpid"
    FROM extracted
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY "bpid"
        ORDER BY "nama_bg_BG" DESC NULLS LAST
    ) AS rn
    FROM cleaned
)
SELECT "nama_bg_BG", "bpid"
FROM ranked
WHERE rn = 1
