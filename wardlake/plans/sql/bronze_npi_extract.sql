-- uses: npi_listings
WITH details AS (
    SELECT load_ts, npi, document
    FROM (SELECT *, try_cast(body AS JSON) AS document FROM npi_detail_responses WHERE http_status = 200)
    WHERE json_type(document) = 'OBJECT'
    QUALIFY request_id = max(request_id) OVER (PARTITION BY load_ts, npi)
),
entries AS (
    SELECT load_ts, unnest(json_extract(document, '$.results[*]')) AS entry
    FROM npi_listings JOIN details USING (load_ts, npi)
)
SELECT entry ->> 'number' AS npi_id,
       coalesce(entry ->> (who || 'first_name'), '') AS first_name,
       coalesce(entry ->> (who || 'last_name'), '') AS last_name,
       coalesce(entry ->> '$.basic.authorized_official_title_or_position', '') AS position,
       coalesce(entry ->> '$.basic.organization_name', '') AS organisation_name,
       coalesce(entry ->> '$.basic.last_updated', '') AS last_updated,
       load_ts::DATE AS refreshed_at
FROM (SELECT *, if((entry ->> 'enumeration_type') = 'NPI-1', '$.basic.', '$.basic.authorized_official_') AS who
      FROM entries)
