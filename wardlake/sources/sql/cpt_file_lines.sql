SELECT * FROM cpt_lines
