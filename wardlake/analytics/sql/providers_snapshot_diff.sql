WITH loads AS (
    SELECT *, lag(load_ts) OVER (PARTITION BY hospital ORDER BY load_ts) AS previous_load
    FROM (SELECT DISTINCT hospital, load_ts FROM emr_providers)
    QUALIFY previous_load IS NOT NULL
),
later AS (SELECT emr_providers.* FROM emr_providers JOIN loads USING (hospital, load_ts)),
earlier AS (
    SELECT staff.* REPLACE (loads.load_ts AS load_ts)
    FROM emr_providers staff JOIN loads ON loads.hospital = staff.hospital AND previous_load = staff.load_ts
),
differences AS (
    SELECT hospital, load_ts, providerid, count(*) FILTER (added) AS rows_added,
           count(*) FILTER (NOT added) AS rows_removed
    FROM (SELECT *, true AS added FROM (FROM later EXCEPT FROM earlier)
          UNION ALL SELECT *, false FROM (FROM earlier EXCEPT FROM later))
    WHERE providerid IS NOT NULL
    GROUP BY ALL
)
SELECT hospital, load_ts, providerid,
       CASE WHEN was_listed IS NULL THEN 'added' WHEN is_listed IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       rows_added, rows_removed
FROM differences
NATURAL LEFT JOIN (SELECT DISTINCT hospital, load_ts, providerid, true AS was_listed FROM earlier)
NATURAL LEFT JOIN (SELECT DISTINCT hospital, load_ts, providerid, true AS is_listed FROM later)
