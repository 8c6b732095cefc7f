-- Trimmed item numbers held under more than one raw code.
SELECT ltrim("item") AS code, COUNT(DISTINCT "item") AS variants,
       COUNT(DISTINCT "dsca_bg_BG") AS descriptions
FROM tcibd001
GROUP BY ltrim("item")
HAVING COUNT(DISTINCT "item") > 1
