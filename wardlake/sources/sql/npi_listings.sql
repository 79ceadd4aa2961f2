SELECT load_ts, search_state, search_city, unnest(document ->> '$.results[*].number') AS npi
FROM (SELECT *, try_cast(body AS JSON) AS document FROM npi_search_responses WHERE http_status = 200)
WHERE json_type(document) = 'OBJECT'
