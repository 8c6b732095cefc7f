-- Latest sales line per (orno, pono); ties go to the row greatest in the other columns.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY "orno", "pono"
        ORDER BY "timestamp" DESC NULLS LAST, "item" DESC NULLS LAST, "ofbp" DESC NULLS LAST,
                 "corn_bg_BG" DESC NULLS LAST, "ttyp" DESC NULLS LAST, "clyn" DESC NULLS LAST,
                 "oamt" DESC NULLS LAST, "pric" DESC NULLS LAST, "qoor" DESC NULLS LAST,
                 "qidl" DESC NULLS LAST, "ddta" DESC NULLS LAST, "odat" DESC NULLS LAST
    ) AS rn
    FROM tdsls401
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
