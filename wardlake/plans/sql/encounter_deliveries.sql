-- uses: typed_encounters
SELECT *, encounterid AS merge_key, list_value(UNPACK(COLUMNS(* EXCLUDE (load_ts))::VARCHAR)) AS compared
FROM (
    SELECT encounterid || if(hospital = 'hosa', '-hos-a', '-hos-b') AS encounterid, encounterid AS src_encounterid,
           patientid, encounterdate, encountertype, providerid, departmentid, procedurecode,
           inserteddate AS src_inserteddate, modifieddate AS src_modifieddate,
           if(hospital = 'hosa', 'hos-a', 'hos-b') AS datasource,
           encounterid IS NULL OR patientid IS NULL AS is_quarantined, load_ts
    FROM typed_encounters
)
