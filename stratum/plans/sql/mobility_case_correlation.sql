-- Pairs of a mobility value and the same location's cases so many days later, correlated.
WITH silver AS ({silver_wide}), moved AS (
    UNPIVOT (SELECT location_key, date, COLUMNS('^mobility_') FROM silver) ON COLUMNS('^mobility_') INTO NAME measure VALUE x
)
SELECT m.location_key, measure, lag_days::INTEGER AS lag_days, count(*) AS pairs,
       CASE WHEN min(x) < max(x) AND min(new_confirmed) < max(new_confirmed) THEN corr(x, new_confirmed) END AS correlation
FROM moved m, (VALUES (0), (7), (14), (21), (28)) lags(lag_days), silver s
WHERE s.location_key = m.location_key AND s.date = m.date + lag_days AND new_confirmed IS NOT NULL
GROUP BY ALL HAVING count(*) >= 30
