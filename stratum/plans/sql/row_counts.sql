-- Rows per feed table, repeats and NULL-key rows included.
SELECT 'epidemiology' AS table_name, count(*)::BIGINT AS row_count FROM epidemiology
UNION ALL SELECT 'hospitalizations', count(*) FROM hospitalizations
UNION ALL SELECT 'mobility', count(*) FROM mobility
UNION ALL SELECT 'vaccinations', count(*) FROM vaccinations
UNION ALL SELECT 'demographics', count(*) FROM demographics
UNION ALL SELECT 'health', count(*) FROM health
