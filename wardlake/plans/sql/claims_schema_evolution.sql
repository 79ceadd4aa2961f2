-- uses: claim_records, claim_file_lines AS lines, line_fields
WITH named AS (
    SELECT load_ts, replace(unnest(fields), ' ', '_') AS column_name FROM line_fields WHERE line_no = 1
),
known AS (SELECT column_name, min(load_ts) AS first_load_ts FROM named GROUP BY ALL)
SELECT load_ts, column_name, first_load_ts,
       (SELECT count(*) FROM named WHERE load_ts = loads.load_ts AND column_name = known.column_name)
           AS files_with_column,
       (SELECT count(*) FROM claim_records WHERE load_ts = loads.load_ts) AS row_count,
       (SELECT count(fields[list_position(names, column_name)]) FROM claim_records WHERE load_ts = loads.load_ts)
           AS filled_values
FROM (SELECT DISTINCT load_ts FROM claim_lines) loads JOIN known ON first_load_ts <= load_ts
