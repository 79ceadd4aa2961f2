-- The merge rule played through load by load. The using query provides `deliveries`, with a `merge_key` and
-- the list of `compared` values.
WITH RECURSIVE
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, dense_rank() OVER (ORDER BY load_ts) AS step FROM deliveries
),
current_after(step, row_no) AS (
    SELECT step, row_no FROM numbered WHERE step = 1
    UNION ALL (
        WITH incoming AS (SELECT * FROM numbered WHERE step = (SELECT max(step) + 1 FROM current_after)),
        kept AS (
            SELECT current_after.step + 1 AS step, row_no, merge_key
            FROM current_after JOIN numbered stored USING (row_no)
            WHERE EXISTS (FROM incoming) AND NOT EXISTS (
                FROM incoming
                WHERE incoming.merge_key = stored.merge_key AND list_bool_or(
                    list_transform(list_zip(incoming.compared, stored.compared), lambda pair: pair[1] <> pair[2])))
        )
        SELECT step, row_no FROM kept
        UNION ALL
        SELECT step, row_no FROM incoming ANTI JOIN kept USING (merge_key)
    )
)
SELECT numbered.* EXCLUDE (row_no, step, merge_key, compared), last_step IS NOT NULL AS is_version,
       loads.load_ts AS closed_at
FROM numbered
LEFT JOIN (SELECT row_no, max(step) AS last_step FROM current_after GROUP BY row_no) USING (row_no)
LEFT JOIN (SELECT DISTINCT step, load_ts FROM numbered) loads ON loads.step = last_step + 1
