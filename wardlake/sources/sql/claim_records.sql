-- Each claim record's fields, with the column names of its file.
-- uses: claim_file_lines AS lines, line_fields
SELECT record.*, list_transform(header.fields, lambda name: replace(name, ' ', '_')) AS names,
       CASE WHEN contains(file_path, 'hospital1') THEN 'hosa' WHEN contains(file_path, 'hospital2') THEN 'hosb'
       END AS datasource
FROM line_fields record JOIN line_fields header USING (file_path)
WHERE header.line_no = 1 AND record.line_no > 1 AND record.line_text <> ''
