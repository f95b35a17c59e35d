-- Bronze mobility after a full-edition load: the key's last settled row, NaN as NULL.
WITH rows_per_file AS (
    SELECT DISTINCT file_id, delivered_at, date, location_key, CASE WHEN isnan(COLUMNS('^mobility_')) THEN NULL ELSE COLUMNS('^mobility_') END
    FROM mobility WHERE edition = 'full' AND date IS NOT NULL AND location_key IS NOT NULL
), settled AS (
    SELECT * FROM rows_per_file QUALIFY count(*) OVER (PARTITION BY file_id, date, location_key) = 1
)
SELECT date, location_key, COLUMNS('^mobility_') FROM settled
QUALIFY row_number() OVER (PARTITION BY date, location_key ORDER BY delivered_at DESC, file_id DESC) = 1
