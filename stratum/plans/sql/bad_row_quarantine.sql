-- Distinct rows per file that have no key, or that share it with a differing row of the file.
WITH rows_per_file AS (SELECT DISTINCT * FROM ({_delivered}))
SELECT feed, file_id, date, location_key, 'null_key' AS reason FROM rows_per_file WHERE no_key
UNION ALL
SELECT feed, file_id, date, location_key, 'conflicting_duplicate' FROM (
    SELECT * FROM rows_per_file WHERE NOT no_key QUALIFY count(*) OVER (PARTITION BY feed, file_id, date, location_key) > 1
)
