-- Keys of the full-edition bronze epidemiology table matched by two or more latest rows.
WITH rows_per_file AS (
    SELECT DISTINCT file_id, delivered_at, date, location_key, COLUMNS('^(new|cumulative)_')
    FROM epidemiology WHERE edition = 'full' AND date IS NOT NULL AND location_key IS NOT NULL
), target AS (
    SELECT DISTINCT date, location_key FROM rows_per_file
    QUALIFY count(*) OVER (PARTITION BY file_id, date, location_key) = 1
)
SELECT s.date, s.location_key, count(*)::BIGINT AS source_rows
FROM epidemiology s JOIN target t ON s.date = t.date AND s.location_key = t.location_key
WHERE s.edition = 'latest'
GROUP BY s.date, s.location_key HAVING count(*) > 1
