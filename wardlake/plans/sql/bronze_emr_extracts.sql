-- uses: extract_cells
SELECT tablename, hospital, load_ts, column_name, count(*) AS row_count, count(nullif(value, '')) AS filled_values,
       count(DISTINCT nullif(value, '')) AS distinct_values, coalesce(sum(length(value)), 0)::BIGINT AS total_characters
FROM extract_cells
GROUP BY ALL
