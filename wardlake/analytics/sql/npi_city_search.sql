-- uses: npi_listings
SELECT npi AS npi_id, row_number() OVER (ORDER BY npi)::INT AS list_position, count(*) AS times_listed
FROM npi_listings
WHERE load_ts = (SELECT max(load_ts) FROM npi_search_responses)
  AND lower(search_state) = 'ca' AND lower(search_city) = 'los angeles' AND npi IS NOT NULL
GROUP BY npi
QUALIFY list_position <= 20
