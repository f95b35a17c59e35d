-- Key figures of each silver row, each looked up among the location's rows of the seven days.
WITH silver AS ({silver_wide}), people AS ({_demographics_refreshed}), days AS (
    SELECT s.location_key, s.date, sum(w.new_confirmed)::BIGINT AS cases_7d,
           sum(w.new_confirmed) FILTER (w.new_tested IS NOT NULL) AS cases,
           sum(w.new_tested) FILTER (w.new_confirmed IS NOT NULL) AS tests
    FROM silver s JOIN silver w ON w.location_key = s.location_key AND w.date BETWEEN s.date - 6 AND s.date
    GROUP BY ALL
), vaccinated AS (
    SELECT s.location_key, s.date, arg_max(v.cumulative_persons_fully_vaccinated, v.date) AS people
    FROM silver s JOIN silver v ON v.location_key = s.location_key AND v.date <= s.date
    WHERE v.cumulative_persons_fully_vaccinated IS NOT NULL GROUP BY ALL
)
SELECT d.location_key, d.date, cases_7d,
       CASE WHEN population > 0 THEN cases_7d * 100000.0 / population END AS incidence_7d,
       CASE WHEN tests > 0 THEN cases / tests END AS positivity_7d,
       CASE WHEN population > 0 THEN v.people / population END AS fully_vaccinated_share
FROM days d LEFT JOIN people p ON p.location_key = d.location_key
LEFT JOIN vaccinated v ON v.location_key = d.location_key AND v.date = d.date
