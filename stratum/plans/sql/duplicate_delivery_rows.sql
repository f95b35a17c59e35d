-- Rows delivered more than once, whole, within one file (NULL equals NULL, NaN equals NaN):
-- each table's rows grouped by the whole row as one struct value.
SELECT 'epidemiology' AS feed, w.file_id, w.date AS date, w.location_key, copies
FROM (SELECT r AS w, count(*)::BIGINT AS copies FROM epidemiology r GROUP BY r HAVING count(*) > 1)
UNION ALL
SELECT 'hospitalizations' AS feed, w.file_id, w.date AS date, w.location_key, copies
FROM (SELECT r AS w, count(*)::BIGINT AS copies FROM hospitalizations r GROUP BY r HAVING count(*) > 1)
UNION ALL
SELECT 'mobility' AS feed, w.file_id, w.date AS date, w.location_key, copies
FROM (SELECT r AS w, count(*)::BIGINT AS copies FROM mobility r GROUP BY r HAVING count(*) > 1)
UNION ALL
SELECT 'vaccinations' AS feed, w.file_id, w.date AS date, w.location_key, copies
FROM (SELECT r AS w, count(*)::BIGINT AS copies FROM vaccinations r GROUP BY r HAVING count(*) > 1)
UNION ALL
SELECT 'demographics' AS feed, w.file_id, NULL::DATE AS date, w.location_key, copies
FROM (SELECT r AS w, count(*)::BIGINT AS copies FROM demographics r GROUP BY r HAVING count(*) > 1)
UNION ALL
SELECT 'health' AS feed, w.file_id, NULL::DATE AS date, w.location_key, copies
FROM (SELECT r AS w, count(*)::BIGINT AS copies FROM health r GROUP BY r HAVING count(*) > 1)
