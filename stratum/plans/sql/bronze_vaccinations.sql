-- Bronze vaccinations after a full-edition load: the six all-vaccine measures
-- from the key's last settled row, the 24 per-brand measures from its first.
WITH rows_per_file AS (
    SELECT DISTINCT file_id, delivered_at, date, location_key,
           CASE WHEN isnan(COLUMNS('^(new|cumulative|total)_')) THEN NULL ELSE COLUMNS('^(new|cumulative|total)_') END
    FROM vaccinations WHERE edition = 'full' AND date IS NOT NULL AND location_key IS NOT NULL
), settled AS (
    SELECT * FROM rows_per_file QUALIFY count(*) OVER (PARTITION BY file_id, date, location_key) = 1
), last_row AS (
    SELECT date, location_key,
           COLUMNS('^(new|cumulative)_(persons_vaccinated|persons_fully_vaccinated|vaccine_doses_administered)$')
    FROM settled
    QUALIFY row_number() OVER (PARTITION BY date, location_key ORDER BY delivered_at DESC, file_id DESC) = 1
), first_row AS (
    SELECT date, location_key, COLUMNS('_(pfizer|moderna|janssen|sinovac)$')
    FROM settled
    QUALIFY row_number() OVER (PARTITION BY date, location_key ORDER BY delivered_at, file_id) = 1
)
SELECT last_row.*, first_row.* EXCLUDE (date, location_key)
FROM last_row JOIN first_row USING (date, location_key)
