-- Bronze demographics after a full-edition load: the key's last settled row.
WITH rows_per_file AS (
    SELECT DISTINCT file_id, delivered_at, location_key, CASE WHEN isnan(COLUMNS(* EXCLUDE (file_id, edition, delivered_at, location_key))) THEN NULL ELSE COLUMNS(* EXCLUDE (file_id, edition, delivered_at, location_key)) END
    FROM demographics WHERE edition = 'full' AND location_key IS NOT NULL
), settled AS (
    SELECT * FROM rows_per_file QUALIFY count(*) OVER (PARTITION BY file_id, location_key) = 1
)
SELECT * EXCLUDE (file_id, delivered_at) FROM settled
QUALIFY row_number() OVER (PARTITION BY location_key ORDER BY delivered_at DESC, file_id DESC) = 1
