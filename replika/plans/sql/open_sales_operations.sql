-- Unfinished operations with the greatest customer reference of sales lines for the item
-- (partner codes need tcibd004, so aitc_bg_BG is NULL here).
SELECT NULLIF(o.pdno, '') AS OrderNo,
       COALESCE(op.opno, 10) AS OpNo,
       NULLIF(op.refo, '') AS refo,
       op.opst AS Status,
       NULLIF(o.cprj, '') AS Project,
       CASE WHEN o.cdld = TIMESTAMP '1970-01-01 00:00:00' THEN o.rdld ELSE o.cdld END AS DueDate,
       NULLIF(substring(o.mitm, 10, 40), '') AS Drawing,
       NULLIF(ltrim(o.mitm), '') AS PartNo,
       o.qoor AS OrderedQuantity,
       NULLIF(main.dsca_bg_BG, '') AS Product,
       NULLIF(MAX(s.corn_bg_BG), '') AS corn_bg_BG,
       CAST(NULL AS VARCHAR) AS aitc_bg_BG
FROM tisfc001 o
JOIN tisfc010 op ON op.pdno = o.pdno
LEFT JOIN tcibd001 main ON trim(main.item) = trim(o.mitm)
LEFT JOIN tdsls401 s ON trim(s.item) = trim(o.mitm)
WHERE op.opst < 7
GROUP BY o.pdno, o.cprj, o.mitm, o.cdld, o.rdld, op.opno, op.opst, o.qoor, main.dsca_bg_BG, op.refo
