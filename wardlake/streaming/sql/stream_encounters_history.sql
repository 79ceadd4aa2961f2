-- uses: silver_encounters
SELECT * FROM silver_encounters
