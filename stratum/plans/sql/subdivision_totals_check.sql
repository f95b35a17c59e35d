-- Reported counts against the sum over the keys that have just one more part.
WITH silver AS ({silver_wide}), counts AS (
    UNPIVOT (SELECT location_key, date, new_confirmed, new_deceased, new_recovered, new_tested FROM silver)
    ON new_confirmed, new_deceased, new_recovered, new_tested INTO NAME measure VALUE n
)
SELECT p.location_key, p.date, p.measure, p.n AS reported, count(*) AS subdivisions, sum(c.n)::BIGINT AS subdivisions_sum,
       (p.n - sum(c.n))::BIGINT AS difference
FROM counts p JOIN counts c ON c.date = p.date AND c.measure = p.measure
    AND array_to_string(string_split(c.location_key, '_')[:-2], '_') = p.location_key AND contains(c.location_key, '_')
GROUP BY p.location_key, p.date, p.measure, p.n
