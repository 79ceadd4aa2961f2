-- uses: typed_encounters
SELECT * FROM typed_encounters WHERE encounterid IS NOT NULL AND recency = 1
