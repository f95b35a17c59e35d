-- The keys of each refreshed table.
SELECT feed, rows_after FROM ({latest_refresh})
