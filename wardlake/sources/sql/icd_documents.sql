SELECT load_ts, url, document ->> 'code' AS code, document ->> 'title' AS title,
       document ->> '$.title."@value"' AS description, (document ->> 'child')::JSON::VARCHAR[] AS child
FROM (SELECT *, try_cast(body AS JSON) AS document FROM icd_responses WHERE http_status = 200)
WHERE json_type(document) = 'OBJECT'
QUALIFY request_id = max(request_id) OVER (PARTITION BY load_ts, url)
