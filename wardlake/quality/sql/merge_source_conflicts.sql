-- uses: extract_cells
WITH delivered AS (
    SELECT tablename, hospital, load_ts, row_no, list(value ORDER BY ordinal_position) AS cells,
           list(column_name ORDER BY ordinal_position) AS names
    FROM extract_cells
    WHERE tablename IN ('patients', 'encounters', 'transactions')
    GROUP BY ALL
),
repeated AS (
    SELECT tablename, hospital, load_ts, cells[1] AS src_id, names, count(*) AS row_count,
           list(DISTINCT cells) AS variants
    FROM delivered
    WHERE cells[1] IS NOT NULL
    GROUP BY ALL
    HAVING row_count > 1
)
SELECT tablename, hospital, load_ts, src_id, row_count, len(variants) AS distinct_rows,
       array_to_string(list_filter(names, lambda name, i: list_bool_or(
           list_transform(variants, lambda cells: cells[i] IS DISTINCT FROM variants[1][i]))), ',') AS differing_columns
FROM repeated
