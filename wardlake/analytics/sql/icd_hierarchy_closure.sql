-- A breadth-first search from every node; a pair is kept the first time it is reached.
-- uses: icd_documents
WITH RECURSIVE
nodes AS (SELECT * FROM icd_documents WHERE load_ts = (SELECT max(load_ts) FROM icd_responses)),
links AS (FROM (SELECT url AS parent, unnest(child) AS target FROM nodes) WHERE target IN (SELECT url FROM nodes)),
pairs(ancestor_url, descendant_url, distance) USING KEY (ancestor_url, descendant_url) AS (
    SELECT url, url, 0 FROM nodes
    UNION ALL
    SELECT DISTINCT ancestor_url, target, distance + 1
    FROM pairs JOIN links ON parent = descendant_url
    WHERE NOT EXISTS (
        FROM recurring.pairs seen WHERE seen.ancestor_url = pairs.ancestor_url AND seen.descendant_url = target)
)
SELECT pairs.*, ancestor.code AS ancestor_code, descendant.code AS descendant_code
FROM pairs JOIN nodes ancestor ON ancestor.url = ancestor_url JOIN nodes descendant ON descendant.url = descendant_url
