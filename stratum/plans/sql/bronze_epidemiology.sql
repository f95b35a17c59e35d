-- Bronze epidemiology after a full-edition load: per key, the row of the last
-- full-edition file (delivered_at, file_id) that holds the key without a
-- conflicting row; whole-row repeats within a file count once.
WITH rows_per_file AS (
    SELECT DISTINCT file_id, delivered_at, date, location_key, COLUMNS('^(new|cumulative)_')
    FROM epidemiology
    WHERE edition = 'full' AND date IS NOT NULL AND location_key IS NOT NULL
), settled AS (
    SELECT * FROM rows_per_file
    QUALIFY count(*) OVER (PARTITION BY file_id, date, location_key) = 1
)
SELECT date, location_key, COLUMNS('^(new|cumulative)_')
FROM settled
QUALIFY row_number() OVER (PARTITION BY date, location_key ORDER BY delivered_at DESC, file_id DESC) = 1
