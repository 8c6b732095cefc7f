-- Sales order headers with empty text turned into NULL, everything else unchanged.
SELECT NULLIF("orno", '') AS "orno", NULLIF("corn_bg_BG", '') AS "corn_bg_BG",
       NULLIF("ccur", '') AS "ccur", NULLIF("ofbp", '') AS "ofbp", NULLIF("itbp", '') AS "itbp",
       NULLIF("stad", '') AS "stad", NULLIF("cdec", '') AS "cdec", "hdst", "oamt", "ddat", "odat",
       "timestamp"
FROM tdsls400
