-- uses: silver_providers
SELECT providerid, firstname, lastname, deptid || '-' || datasource AS deptid, npi, datasource
FROM silver_providers
WHERE NOT is_quarantined
