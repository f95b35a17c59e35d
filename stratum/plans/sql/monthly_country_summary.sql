-- Monthly totals of silver by country and number of underscores in the key.
WITH silver AS ({silver_wide})
SELECT split_part(location_key, '_', 1) AS country,
       (length(location_key) - length(replace(location_key, '_', '')))::INTEGER AS level,
       date_trunc('month', date)::DATE AS month, count(DISTINCT location_key) AS locations,
       sum(new_confirmed)::BIGINT AS new_confirmed, sum(new_deceased)::BIGINT AS new_deceased, sum(new_tested)::BIGINT AS new_tested,
       sum(new_hospitalized_patients)::BIGINT AS new_hospitalized_patients,
       sum(new_vaccine_doses_administered) AS new_vaccine_doses_administered, avg(mobility_workplaces) AS mobility_workplaces
FROM silver GROUP BY ALL
