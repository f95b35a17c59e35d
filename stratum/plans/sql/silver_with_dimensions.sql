-- Silver rows with the refreshed demographics of their location.
WITH silver AS ({silver_wide}), people AS ({_demographics_refreshed}), care AS ({_health_refreshed})
SELECT s.*, p.* EXCLUDE (location_key), c.* EXCLUDE (location_key)
FROM silver s LEFT JOIN people p ON p.location_key = s.location_key LEFT JOIN care c ON c.location_key = s.location_key
