-- uses: encounter_deliveries
SELECT * FROM encounter_deliveries QUALIFY dense_rank() OVER (ORDER BY load_ts) <> 2
