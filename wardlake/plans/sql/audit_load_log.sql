-- Each microsecond has a block of ten ids, one for every hospital and entity.
-- uses: extract_cells
SELECT 10 * (epoch_us(load_ts) - epoch_us(TIMESTAMP '0001-01-01')) + if(hospital = 'hosa', 0, 5)
           + list_position(['departments', 'providers', 'patients', 'encounters', 'transactions'], tablename) AS id,
       if(hospital = 'hosa', 'hos-a', 'hos-b') AS data_source, tablename, count(*) AS numberofrowscopied,
       CASE WHEN table_name = 'emr_patients_b' THEN 'Updated_Date'
            WHEN tablename NOT IN ('departments', 'providers') THEN 'ModifiedDate' END AS watermarkcolumnname,
       load_ts AS loaddate
FROM extract_cells
WHERE ordinal_position = 1
GROUP BY table_name, tablename, hospital, load_ts
