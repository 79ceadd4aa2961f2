-- uses: encounter_deliveries_without_second_load AS deliveries, traced_deliveries, stamped_versions
SELECT * FROM stamped_versions
