-- Daily-feed rows delivered more than 7 days after their date (UTC calendar dates).
WITH rows AS (
    SELECT 'epidemiology' AS feed, file_id, date, location_key, delivered_at FROM epidemiology
    UNION ALL SELECT 'hospitalizations', file_id, date, location_key, delivered_at FROM hospitalizations
    UNION ALL SELECT 'mobility', file_id, date, location_key, delivered_at FROM mobility
    UNION ALL SELECT 'vaccinations', file_id, date, location_key, delivered_at FROM vaccinations
)
SELECT feed, file_id, date, location_key,
       (CAST(timezone('UTC', delivered_at) AS DATE) - date)::INTEGER AS lag_days
FROM rows
WHERE date IS NOT NULL AND (CAST(timezone('UTC', delivered_at) AS DATE) - date) > 7
