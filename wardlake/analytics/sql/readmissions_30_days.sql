-- uses: encounters
WITH admissions AS (
    SELECT hospital, encounterid, patientid, departmentid, encounterdate
    FROM encounters
    WHERE patientid IS NOT NULL AND encounterdate IS NOT NULL AND lower(trim(encountertype, ' ')) = 'inpatient'
),
followed AS (
    SELECT *, (SELECT min(later.encounterdate) FROM admissions later
               WHERE later.hospital = admissions.hospital AND later.patientid = admissions.patientid
                 AND later.encounterdate > admissions.encounterdate) - encounterdate AS days
    FROM admissions
)
SELECT * EXCLUDE (days), days::INT AS days_to_next, coalesce(days <= 30, false) AS readmitted FROM followed
