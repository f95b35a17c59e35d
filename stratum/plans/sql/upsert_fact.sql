-- The full-edition bronze epidemiology table upserted with the newest latest row per key:
-- the row of the last latest file holding the key, left out when that file holds
-- differing rows for it. Kept, updated and inserted rows, unioned.
WITH full_rows AS (
    SELECT DISTINCT file_id, delivered_at, date, location_key, COLUMNS('^(new|cumulative)_')
    FROM epidemiology WHERE edition = 'full' AND date IS NOT NULL AND location_key IS NOT NULL
), target AS (
    SELECT date, location_key, COLUMNS('^(new|cumulative)_') FROM (
        SELECT * FROM full_rows QUALIFY count(*) OVER (PARTITION BY file_id, date, location_key) = 1
    )
    QUALIFY row_number() OVER (PARTITION BY date, location_key ORDER BY delivered_at DESC, file_id DESC) = 1
), latest_rows AS (
    SELECT DISTINCT file_id, delivered_at, date, location_key, COLUMNS('^(new|cumulative)_')
    FROM epidemiology WHERE edition = 'latest' AND date IS NOT NULL AND location_key IS NOT NULL
), newest AS (
    SELECT *, count(*) OVER (PARTITION BY file_id, date, location_key) AS n FROM latest_rows
    QUALIFY dense_rank() OVER (PARTITION BY date, location_key ORDER BY delivered_at DESC, file_id DESC) = 1
), source AS (
    SELECT date, location_key, COLUMNS('^(new|cumulative)_') FROM newest WHERE n = 1
)
SELECT t.* FROM target t WHERE NOT EXISTS (SELECT 1 FROM source s WHERE s.date = t.date AND s.location_key = t.location_key)
UNION ALL
SELECT s.* FROM source s
