-- uses: gold_dim_provider, gold_dim_npi
SELECT datasource, providerid, npi,
       CASE WHEN npi IS NULL THEN 'no_npi'
            WHEN count(npi_id) = 0 THEN 'not_in_registry'
            WHEN bool_or(nullif(lower(trim(firstname, ' ')), '') = lower(trim(first_name, ' '))
                     AND nullif(lower(trim(lastname, ' ')), '') = lower(trim(last_name, ' '))) THEN 'verified'
            ELSE 'name_differs' END AS verdict,
       count(npi) OVER (PARTITION BY npi) AS providers_with_npi
FROM gold_dim_provider LEFT JOIN gold_dim_npi ON npi_id = npi::VARCHAR
GROUP BY datasource, providerid, npi
