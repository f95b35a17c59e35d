-- Health after a full load and the latest refresh: every measure from the key's last settled row, latest files
-- after full ones, except pollution_mortality_rate, which only the key's first full row supplies.
WITH rows_per_file AS (
    SELECT DISTINCT file_id, edition, delivered_at, location_key, CASE WHEN isnan(COLUMNS(* EXCLUDE (file_id, edition, delivered_at, location_key))) THEN NULL ELSE COLUMNS(* EXCLUDE (file_id, edition, delivered_at, location_key)) END
    FROM health WHERE location_key IS NOT NULL
), settled AS (
    SELECT * FROM rows_per_file QUALIFY count(*) OVER (PARTITION BY file_id, location_key) = 1
), last_row AS (
    SELECT * FROM settled
    QUALIFY row_number() OVER (PARTITION BY location_key ORDER BY edition = 'latest' DESC, delivered_at DESC, file_id DESC) = 1
), first_row AS (
    SELECT location_key, pollution_mortality_rate FROM settled WHERE edition = 'full'
    QUALIFY row_number() OVER (PARTITION BY location_key ORDER BY delivered_at, file_id) = 1
)
SELECT l.location_key, l.life_expectancy, l.smoking_prevalence, l.diabetes_prevalence, l.infant_mortality_rate,
       l.adult_male_mortality_rate, l.adult_female_mortality_rate, f.pollution_mortality_rate,
       l.comorbidity_mortality_rate, l.hospital_beds_per_1000, l.nurses_per_1000, l.physicians_per_1000,
       l.health_expenditure_usd, l.out_of_pocket_health_expenditure_usd
FROM last_row l LEFT JOIN first_row f USING (location_key)
