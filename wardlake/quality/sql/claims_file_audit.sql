WITH measured AS (
    SELECT *, len(string_split(regexp_replace(line_text, '"[^"]*"', '', 'g'), ',')) AS fields,
           line_no > 1 AND line_text <> '' AS is_record
    FROM claim_lines
),
compared AS (
    SELECT *, arg_min(fields, line_no) OVER (PARTITION BY file_path)::INT AS header_fields,
           row_number() OVER (PARTITION BY is_record, line_text ORDER BY load_ts, file_path, line_no) AS occurrence
    FROM measured
)
SELECT file_path, load_ts, header_fields, count(*) FILTER (is_record) AS record_count,
       count(*) FILTER (line_no > 1 AND line_text = '') AS empty_lines,
       count(*) FILTER (is_record AND fields < header_fields) AS short_records,
       count(*) FILTER (is_record AND fields > header_fields) AS long_records,
       count(*) FILTER (is_record AND occurrence > 1) AS repeated_records
FROM compared
GROUP BY ALL
