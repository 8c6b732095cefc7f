-- Partners whose names are equal or a few edits apart, directly or through others.
WITH RECURSIVE partners AS (
    SELECT "bpid", lower(trim(regexp_replace("nama_bg_BG", '\s+', ' ', 'g'))) AS name
    FROM tccom100
    WHERE NOT contains("nama_bg_BG", 'TAX') AND trim(regexp_replace("nama_bg_BG", '\s+', ' ', 'g')) <> ''
),
names AS (SELECT DISTINCT name FROM partners),
letters AS (SELECT name, length(name) AS size FROM names),
chars AS (
    SELECT DISTINCT c, chr(CAST(33 + dense_rank() OVER (ORDER BY c) AS INT)) AS code
    FROM (SELECT DISTINCT UNNEST(string_split(name, '')) AS c FROM names)
),
coded AS (
    SELECT name, string_agg(code, '' ORDER BY place) AS code
    FROM (SELECT name, UNNEST(string_split(name, '')) AS c, generate_subscripts(string_split(name, ''), 1) AS place FROM names)
    JOIN chars USING (c) GROUP BY name
),
links AS (
    SELECT a.name AS a, b.name AS b FROM coded a JOIN coded b
    ON levenshtein(a.code, b.code) <= LEAST(LEAST(length(a.name), length(b.name)) // 5, 2)
),
reached AS (
    SELECT a, b FROM links
    UNION
    SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
),
grouped AS (
    SELECT p."bpid", p.name, MIN(r.b) AS least FROM partners p JOIN reached r ON r.a = p.name GROUP BY p."bpid", p.name
)
SELECT "bpid", MIN("bpid") OVER (PARTITION BY least) AS group_id, COUNT(*) OVER (PARTITION BY least) AS partners,
       (SELECT COUNT(DISTINCT name) FROM grouped g WHERE g.least = grouped.least) AS names
FROM grouped
