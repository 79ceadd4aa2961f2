-- uses: icd_documents
WITH RECURSIVE walk AS (
    SELECT *, [url] AS path FROM icd_documents WHERE url = 'https://codes.example/icd/10/root'
    UNION ALL
    SELECT icd_documents.*, list_append(path, url)
    FROM (SELECT load_ts, path, unnest(child) AS url FROM walk) JOIN icd_documents USING (load_ts, url)
    WHERE NOT list_contains(path, url)
)
SELECT code AS icd_code, 'ICD-10' AS icd_code_type, coalesce(description, '') AS code_description,
       load_ts::DATE AS inserted_date, load_ts::DATE AS updated_date, true AS is_current_flag
FROM walk
WHERE child IS NULL AND code IS NOT NULL AND title IS NOT NULL
