-- uses: cpt_file_lines AS lines, line_fields
SELECT fields[list_position(names, 'cpt_codes')] AS cpt_codes,
       fields[list_position(names, 'procedure_code_category')] AS procedure_code_category,
       fields[list_position(names, 'procedure_code_descriptions')] AS procedure_code_descriptions,
       fields[list_position(names, 'code_status')] AS code_status
FROM line_fields
JOIN (SELECT file_path, list_transform(fields, lambda name: lower(replace(name, ' ', '_'))) AS names
      FROM line_fields WHERE line_no = 1) USING (file_path)
WHERE line_no > 1 AND line_text <> ''
