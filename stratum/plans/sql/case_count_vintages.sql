-- For every delivery day, the state that all files up to then leave, summed up by country, level and date.
-- Rows that say the same as the delivery day before are left out.
WITH rows_per_file AS (
    SELECT DISTINCT file_id, delivered_at, date, location_key, COLUMNS('^(new|cumulative)_')
    FROM epidemiology WHERE date IS NOT NULL AND location_key IS NOT NULL
), settled AS (
    SELECT * FROM rows_per_file QUALIFY count(*) OVER (PARTITION BY file_id, date, location_key) = 1
), days AS (
    SELECT DISTINCT delivered_at::DATE AS known_on FROM epidemiology
), states AS (
    SELECT * FROM days JOIN settled ON delivered_at::DATE <= known_on
    QUALIFY row_number() OVER (PARTITION BY known_on, date, location_key ORDER BY delivered_at DESC, file_id DESC) = 1
), totals AS (
    SELECT split_part(location_key, '_', 1) AS country,
           (length(location_key) - length(replace(location_key, '_', '')))::INT AS level,
           date, known_on, count(*) AS locations,
           sum(new_confirmed)::BIGINT AS new_confirmed, sum(new_deceased)::BIGINT AS new_deceased
    FROM states GROUP BY ALL
)
SELECT * FROM totals
WINDOW series AS (PARTITION BY country, level, date ORDER BY known_on)
QUALIFY row_number() OVER series = 1
     OR (locations, new_confirmed, new_deceased) IS DISTINCT FROM
        (lag(locations) OVER series, lag(new_confirmed) OVER series, lag(new_deceased) OVER series)
