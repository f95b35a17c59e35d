-- Per daily feed and location: newest date held and last delivery time.
WITH rows AS (
    SELECT 'epidemiology' AS feed, date, location_key, delivered_at FROM epidemiology
    UNION ALL SELECT 'hospitalizations', date, location_key, delivered_at FROM hospitalizations
    UNION ALL SELECT 'mobility', date, location_key, delivered_at FROM mobility
    UNION ALL SELECT 'vaccinations', date, location_key, delivered_at FROM vaccinations
)
SELECT feed, location_key, max(date) AS last_date, max(delivered_at) AS last_delivered_at
FROM rows WHERE date IS NOT NULL AND location_key IS NOT NULL
GROUP BY feed, location_key
