-- Current epidemiology value per key over both editions: files apply in
-- delivered_at, file_id order; the last file holding the key without a
-- differing row for it wins, with its file_id.
WITH rows_per_file AS (
    SELECT DISTINCT file_id, delivered_at, date, location_key, COLUMNS('^(new|cumulative)_')
    FROM epidemiology WHERE date IS NOT NULL AND location_key IS NOT NULL
), settled AS (
    SELECT * FROM rows_per_file QUALIFY count(*) OVER (PARTITION BY file_id, date, location_key) = 1
)
SELECT date, location_key, file_id, COLUMNS('^(new|cumulative)_')
FROM settled
QUALIFY row_number() OVER (PARTITION BY date, location_key ORDER BY delivered_at DESC, file_id DESC) = 1
