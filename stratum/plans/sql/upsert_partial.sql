-- Vaccinations after a full load: the newest latest rows bring the six measures of all vaccines, nothing else.
WITH target AS ({bronze_vaccinations}), latest_rows AS (
    SELECT DISTINCT file_id, delivered_at, date, location_key, CASE WHEN isnan(COLUMNS(* EXCLUDE (file_id, edition, delivered_at, date, location_key))) THEN NULL ELSE COLUMNS(* EXCLUDE (file_id, edition, delivered_at, date, location_key)) END
    FROM vaccinations WHERE edition = 'latest' AND date IS NOT NULL AND location_key IS NOT NULL
), newest AS (
    SELECT *, count(*) OVER (PARTITION BY file_id, date, location_key) AS n FROM latest_rows
    QUALIFY dense_rank() OVER (PARTITION BY date, location_key ORDER BY delivered_at DESC, file_id DESC) = 1
), source AS (SELECT * EXCLUDE (file_id, delivered_at, n) FROM newest WHERE n = 1)
SELECT date, location_key,
       CASE WHEN s.hit THEN s.new_persons_vaccinated ELSE t.new_persons_vaccinated END AS new_persons_vaccinated,
       CASE WHEN s.hit THEN s.cumulative_persons_vaccinated ELSE t.cumulative_persons_vaccinated END AS cumulative_persons_vaccinated,
       CASE WHEN s.hit THEN s.new_persons_fully_vaccinated ELSE t.new_persons_fully_vaccinated END AS new_persons_fully_vaccinated,
       CASE WHEN s.hit THEN s.cumulative_persons_fully_vaccinated ELSE t.cumulative_persons_fully_vaccinated END AS cumulative_persons_fully_vaccinated,
       CASE WHEN s.hit THEN s.new_vaccine_doses_administered ELSE t.new_vaccine_doses_administered END AS new_vaccine_doses_administered,
       CASE WHEN s.hit THEN s.cumulative_vaccine_doses_administered ELSE t.cumulative_vaccine_doses_administered END AS cumulative_vaccine_doses_administered,
       t.* EXCLUDE (date, location_key, new_persons_vaccinated, cumulative_persons_vaccinated, new_persons_fully_vaccinated, cumulative_persons_fully_vaccinated, new_vaccine_doses_administered, cumulative_vaccine_doses_administered)
FROM target t FULL JOIN (SELECT *, true AS hit FROM source) s USING (date, location_key)
