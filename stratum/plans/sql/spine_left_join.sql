-- Latest hospitalization and mobility rows left-joined onto latest epidemiology rows, as delivered.
WITH e AS (SELECT location_key, date, COLUMNS('^(new|cumulative)_') FROM epidemiology WHERE edition = 'latest'),
     h AS (SELECT location_key, date, COLUMNS('_patients$') FROM hospitalizations WHERE edition = 'latest'),
     m AS (SELECT location_key, date, COLUMNS('^mobility_') FROM mobility WHERE edition = 'latest')
SELECT e.location_key, e.date, e.* EXCLUDE (location_key, date), h.* EXCLUDE (location_key, date),
       m.* EXCLUDE (location_key, date)
FROM e
LEFT JOIN h ON h.location_key = e.location_key AND h.date = e.date
LEFT JOIN m ON m.location_key = e.location_key AND m.date = e.date
