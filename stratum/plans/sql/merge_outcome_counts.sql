-- Kept, updated and inserted rows of the epidemiology fact upsert.
WITH full_rows AS (
    SELECT DISTINCT file_id, delivered_at, date, location_key, COLUMNS('^(new|cumulative)_')
    FROM epidemiology WHERE edition = 'full' AND date IS NOT NULL AND location_key IS NOT NULL
), target AS (
    SELECT DISTINCT date, location_key FROM full_rows
    QUALIFY count(*) OVER (PARTITION BY file_id, date, location_key) = 1
), latest_rows AS (
    SELECT DISTINCT file_id, delivered_at, date, location_key, COLUMNS('^(new|cumulative)_')
    FROM epidemiology WHERE edition = 'latest' AND date IS NOT NULL AND location_key IS NOT NULL
), newest AS (
    SELECT *, count(*) OVER (PARTITION BY file_id, date, location_key) AS n FROM latest_rows
    QUALIFY dense_rank() OVER (PARTITION BY date, location_key ORDER BY delivered_at DESC, file_id DESC) = 1
), source AS (
    SELECT DISTINCT date, location_key FROM newest WHERE n = 1
)
SELECT
    (SELECT count(*) FROM target t WHERE NOT EXISTS (SELECT 1 FROM source s WHERE s.date = t.date AND s.location_key = t.location_key))::BIGINT AS rows_kept,
    (SELECT count(*) FROM target t WHERE EXISTS (SELECT 1 FROM source s WHERE s.date = t.date AND s.location_key = t.location_key))::BIGINT AS rows_updated,
    (SELECT count(*) FROM source s WHERE NOT EXISTS (SELECT 1 FROM target t WHERE s.date = t.date AND s.location_key = t.location_key))::BIGINT AS rows_inserted
