-- uses: npi_listings
WITH listed AS (
    SELECT npi, min(load_ts)::DATE AS first_listed, max(load_ts)::DATE AS last_listed
    FROM npi_listings
    WHERE lower(search_state) = 'ca' AND lower(search_city) = 'los angeles' AND npi IS NOT NULL
    GROUP BY npi
),
details AS (
    SELECT load_ts, npi, json_extract(document, '$.results[*]') AS results
    FROM (SELECT *, try_cast(body AS JSON) AS document FROM npi_detail_responses WHERE http_status = 200)
    WHERE json_type(document) = 'OBJECT' AND len(results) > 0
    QUALIFY row_number() OVER (PARTITION BY npi ORDER BY load_ts DESC, request_id DESC) = 1
),
entries AS (
    SELECT npi, result_no, entry ->> 'number' AS npi_id,
           coalesce(entry ->> (who || 'first_name'), '') AS first_name,
           coalesce(entry ->> (who || 'last_name'), '') AS last_name,
           coalesce(entry ->> '$.basic.authorized_official_title_or_position', '') AS position,
           coalesce(entry ->> '$.basic.organization_name', '') AS organisation_name,
           coalesce(entry ->> '$.basic.last_updated', '') AS last_updated, load_ts::DATE AS detail_date
    FROM (SELECT *, if((entry ->> 'enumeration_type') = 'NPI-1', '$.basic.', '$.basic.authorized_official_') AS who
          FROM (SELECT npi, load_ts, unnest(results) AS entry, generate_subscripts(results, 1) AS result_no
                FROM details))
)
SELECT npi AS listed_number, coalesce(result_no, 0)::INT AS result_no, first_listed, last_listed,
       entries.* EXCLUDE (npi, result_no)
FROM listed LEFT JOIN entries USING (npi)
