SELECT * FROM claim_lines
