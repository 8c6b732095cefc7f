-- Open production orders by open operation in the planning system's 29 columns.
WITH board AS (
    SELECT DISTINCT
        o."pdno" AS "OrderNo", o."cprj" AS "Project", p."dsca_bg_BG" AS "ProjectDescription",
        LTRIM(o."mitm", ' ') AS "PartNo", m."dsca_bg_BG" AS "Product",
        CASE WHEN o."cdld" = TIMESTAMP '1970-01-01' THEN o."rdld" ELSE o."cdld" END AS "DueDate",
        COALESCE(w."opno", 10) AS "OpNo", COALESCE(w."tano", '10') AS "TaskNo",
        COALESCE(t."dsca_bg_BG", 'Поръчка без операции') AS "Operation", COALESCE(w."cwoc", '999') AS "ResourceGroup",
        COALESCE(w."qpli", o."qrdr") AS "OrderedQuantity",
        CASE WHEN w."qpli" IS NULL THEN o."qrdr" - o."qdlv" ELSE w."qpli" - w."qcmp" END AS "RemainingQuantity",
        w."rutm" AS "RemainingTime", COALESCE(CAST(w."mvtm" AS DOUBLE) / 24, 0) AS "MoveTime",
        COALESCE(c."dsca_bg_BG", 'Поръчки без операции') AS "ResourceGroupName", 'Време за Партида' AS "TimeType",
        SUBSTRING(o."mitm", 10, 40) AS "Drawing", COALESCE(w."mopr", 0) AS "NumOfOp", m."wght" AS "Weight",
        v."dsca_bg_BG" AS "CoverType", r."item" AS "MaterialType", r."seab_bg_BG" AS "Thickness",
        o."cdld" AS "ConfirmedDeliveryDate",
        CASE WHEN o."cdld" = TIMESTAMP '1970-01-01' THEN 0 ELSE 1 END AS "ConfirmedDeliveryDateFromLN",
        o."rgrp" AS "RoutingGroup", 0 AS "PlannedOrder", r."dscb_bg_BG" AS "Dscb", p."seab" AS "Seab",
        w."opst" AS "Status"
    FROM tisfc001 o
    JOIN tcibd001 m ON m."item" = o."mitm"
    LEFT JOIN tisfc010 w ON w."pdno" = o."pdno" AND w."opst" <= 5
    LEFT JOIN tirou003 t ON t."tano" = w."tano"
    LEFT JOIN tirou001 c ON c."cwoc" = w."cwoc"
    LEFT JOIN tcmcs052 p ON p."cprj" = o."cprj"
    LEFT JOIN tcmcs061 v ON v."cpln" = m."cpln"
    LEFT JOIN ticst001 s ON s."pdno" = o."pdno" AND s."pono" = 10
    LEFT JOIN tcibd001 r ON r."item" = s."sitm" AND r."citg" = '301'
    WHERE o."osta" <= 70 AND o."rdld" > TIMESTAMP '2023-01-01'
)
SELECT NULLIF("OrderNo", '') AS "OrderNo",
       NULLIF("Project", '') AS "Project",
       NULLIF("ProjectDescription", '') AS "ProjectDescription",
       NULLIF("PartNo", '') AS "PartNo",
       NULLIF("Product", '') AS "Product",
       "DueDate",
       "OpNo",
       NULLIF("TaskNo", '') AS "TaskNo",
       NULLIF("Operation", '') AS "Operation",
       NULLIF("ResourceGroup", '') AS "ResourceGroup",
       "OrderedQuantity",
       "RemainingQuantity",
       "RemainingTime",
       "MoveTime",
       NULLIF("ResourceGroupName", '') AS "ResourceGroupName",
       NULLIF("TimeType", '') AS "TimeType",
       NULLIF("Drawing", '') AS "Drawing",
       "NumOfOp",
       "Weight",
       NULLIF("CoverType", '') AS "CoverType",
       NULLIF("MaterialType", '') AS "MaterialType",
       NULLIF("Thickness", '') AS "Thickness",
       "ConfirmedDeliveryDate",
       "ConfirmedDeliveryDateFromLN",
       NULLIF("RoutingGroup", '') AS "RoutingGroup",
       "PlannedOrder",
       NULLIF("Dscb", '') AS "Dscb",
       NULLIF("Seab", '') AS "Seab",
       "Status"
FROM board
