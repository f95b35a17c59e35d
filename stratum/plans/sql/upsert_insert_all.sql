-- Mobility after a full load: rows whose key the newest latest rows lack, and those rows, whole.
WITH target AS ({bronze_mobility}), latest_rows AS (
    SELECT DISTINCT file_id, delivered_at, date, location_key, CASE WHEN isnan(COLUMNS(* EXCLUDE (file_id, edition, delivered_at, date, location_key))) THEN NULL ELSE COLUMNS(* EXCLUDE (file_id, edition, delivered_at, date, location_key)) END
    FROM mobility WHERE edition = 'latest' AND date IS NOT NULL AND location_key IS NOT NULL
), newest AS (
    SELECT *, count(*) OVER (PARTITION BY file_id, date, location_key) AS n FROM latest_rows
    QUALIFY dense_rank() OVER (PARTITION BY date, location_key ORDER BY delivered_at DESC, file_id DESC) = 1
), source AS (SELECT * EXCLUDE (file_id, delivered_at, n) FROM newest WHERE n = 1)
SELECT t.* FROM target t ANTI JOIN source s USING (date, location_key)
UNION ALL BY NAME
SELECT * FROM source
