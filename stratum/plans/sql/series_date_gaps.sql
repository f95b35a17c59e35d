-- Runs of missing dates inside each location's epidemiology series after the refresh.
WITH rows_per_file AS (
    SELECT DISTINCT file_id, date, location_key, COLUMNS('^(new|cumulative)_')
    FROM epidemiology WHERE date IS NOT NULL AND location_key IS NOT NULL
), days AS (
    SELECT DISTINCT location_key, date FROM rows_per_file
    QUALIFY count(*) OVER (PARTITION BY file_id, date, location_key) = 1
), nxt AS (
    SELECT location_key, date, lead(date) OVER (PARTITION BY location_key ORDER BY date) AS next_date FROM days
)
SELECT location_key, date + 1 AS gap_start, next_date - 1 AS gap_end, (next_date - date - 1)::INTEGER AS missing_days
FROM nxt WHERE next_date - date > 1
