-- Outstanding components of open production orders (the planned-order branch needs cprrp010).
SELECT NULLIF(m.pdno, '') AS OrderNo,
       NULLIF(ltrim(o.mitm), '') AS MainItem,
       NULLIF(ltrim(m.sitm), '') AS RequiredItem,
       NULLIF(p.dsca_bg_BG, '') AS RequiredMaterial,
       CASE WHEN m.opno = 0 THEN 10 ELSE m.opno END AS OpNo,
       CAST(m.ques - m.qucs AS DECIMAL(18,4)) AS RequiredQuantity,
       NULLIF(p.cdf_adal_bg_BG, '') AS AdalCode,
       p.cdf_quad AS ItemSquare
FROM ticst001 m
JOIN tisfc001 o ON o.pdno = m.pdno AND o.osta <= 70
JOIN tcibd001 p ON p.item = o.mitm
WHERE m.ques - m.qucs > 0.01
  AND ltrim(o.mitm) <> ltrim(m.sitm)
