-- Location keys with surrounding spaces, lower-case letters or more than ten characters.
WITH keys AS (
    SELECT location_key FROM epidemiology UNION ALL SELECT location_key FROM hospitalizations
    UNION ALL SELECT location_key FROM mobility UNION ALL SELECT location_key FROM vaccinations
    UNION ALL SELECT location_key FROM demographics UNION ALL SELECT location_key FROM health
), counted AS (
    SELECT location_key, count(*)::BIGINT AS rows FROM keys WHERE location_key IS NOT NULL GROUP BY location_key
)
SELECT location_key, 'whitespace' AS problem, rows FROM counted
WHERE starts_with(location_key, ' ') OR ends_with(location_key, ' ')
UNION ALL SELECT location_key, 'lowercase', rows FROM counted WHERE regexp_matches(location_key, '\p{Ll}')
UNION ALL SELECT location_key, 'over_10_chars', rows FROM counted WHERE length(location_key) > 10
