-- One row per value of every extract, with a number for the row that it belongs to.
SELECT cells.*, regexp_replace(cells.table_name, '^emr_|_[ab]$', '', 'g') AS tablename, ordinal_position
FROM (
    FROM (SELECT 'emr_departments' AS table_name, row_number() OVER () AS row_no, * FROM emr_departments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_no, hospital, load_ts))))
    UNION ALL BY NAME
    FROM (SELECT 'emr_providers' AS table_name, row_number() OVER () AS row_no, * FROM emr_providers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_no, hospital, load_ts))))
    UNION ALL BY NAME
    FROM (SELECT 'emr_patients_a' AS table_name, row_number() OVER () AS row_no, 'hosa' AS hospital, *
          FROM emr_patients_a)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_no, hospital, load_ts))))
    UNION ALL BY NAME
    FROM (SELECT 'emr_patients_b' AS table_name, row_number() OVER () AS row_no, 'hosb' AS hospital, *
          FROM emr_patients_b)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_no, hospital, load_ts))))
    UNION ALL BY NAME
    FROM (SELECT 'emr_encounters' AS table_name, row_number() OVER () AS row_no, * FROM emr_encounters)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_no, hospital, load_ts))))
    UNION ALL BY NAME
    FROM (SELECT 'emr_transactions' AS table_name, row_number() OVER () AS row_no, * FROM emr_transactions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_no, hospital, load_ts))))
) cells
JOIN information_schema.columns USING (table_name, column_name)
