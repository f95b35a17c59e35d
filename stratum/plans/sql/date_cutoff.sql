-- Epidemiology rows dated on or after 2022-09-20, unchanged.
SELECT * FROM epidemiology WHERE date >= DATE '2022-09-20'
