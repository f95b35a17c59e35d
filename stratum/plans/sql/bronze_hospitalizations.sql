-- Bronze hospitalizations after a full-edition load: the key's last settled row.
WITH rows_per_file AS (
    SELECT DISTINCT file_id, delivered_at, date, location_key, COLUMNS('^(new|cumulative|current)_')
    FROM hospitalizations WHERE edition = 'full' AND date IS NOT NULL AND location_key IS NOT NULL
), settled AS (
    SELECT * FROM rows_per_file QUALIFY count(*) OVER (PARTITION BY file_id, date, location_key) = 1
)
SELECT date, location_key, COLUMNS('^(new|cumulative|current)_') FROM settled
QUALIFY row_number() OVER (PARTITION BY date, location_key ORDER BY delivered_at DESC, file_id DESC) = 1
