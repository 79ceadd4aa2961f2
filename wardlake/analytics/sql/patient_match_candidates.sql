-- DuckDB's edit distance counts bytes, so each pair is first rewritten in one-byte letters.
-- uses: patient_rows
WITH named AS (
    SELECT *, lower(trim(firstname, ' ')) || ' ' || lower(trim(lastname, ' ')) AS name
    FROM patient_rows
    WHERE patientid IS NOT NULL AND recency = 1 AND born_on <> '1900-01-01'
),
pairs AS (
    SELECT a.patientid AS patientid_a, b.patientid AS patientid_b, born_on AS dob, a.name AS name_a, b.name AS name_b,
           array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS letters,
           array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS one_byte
    FROM named a JOIN named b USING (born_on)
    WHERE a.hospital = 'hosa' AND b.hospital = 'hosb'
)
SELECT patientid_a, patientid_b, dob,
       levenshtein(translate(name_a, letters, one_byte), translate(name_b, letters, one_byte))::INT AS name_distance
FROM pairs
WHERE name_distance <= 2
