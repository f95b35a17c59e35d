-- Every delivered row of the six feeds: its keys, and the whole row as text, with NaN counted as NULL.
SELECT 'epidemiology' AS feed, file_id, edition, date, location_key,
       location_key IS NULL OR date IS NULL AS no_key, replace(t::VARCHAR, 'nan', 'NULL') AS whole FROM epidemiology t
UNION ALL
SELECT 'hospitalizations' AS feed, file_id, edition, date, location_key,
       location_key IS NULL OR date IS NULL AS no_key, replace(t::VARCHAR, 'nan', 'NULL') AS whole FROM hospitalizations t
UNION ALL
SELECT 'mobility' AS feed, file_id, edition, date, location_key,
       location_key IS NULL OR date IS NULL AS no_key, replace(t::VARCHAR, 'nan', 'NULL') AS whole FROM mobility t
UNION ALL
SELECT 'vaccinations' AS feed, file_id, edition, date, location_key,
       location_key IS NULL OR date IS NULL AS no_key, replace(t::VARCHAR, 'nan', 'NULL') AS whole FROM vaccinations t
UNION ALL
SELECT 'demographics' AS feed, file_id, edition, NULL::DATE AS date, location_key,
       location_key IS NULL AS no_key, replace(t::VARCHAR, 'nan', 'NULL') AS whole FROM demographics t
UNION ALL
SELECT 'health' AS feed, file_id, edition, NULL::DATE AS date, location_key,
       location_key IS NULL AS no_key, replace(t::VARCHAR, 'nan', 'NULL') AS whole FROM health t
