-- Latest epidemiology rows flagged when a full-edition row has an equal (date, location_key).
SELECT l.file_id, l.date, l.location_key,
       EXISTS (SELECT 1 FROM epidemiology r
               WHERE r.edition = 'full' AND r.date = l.date AND r.location_key = l.location_key) AS matched
FROM epidemiology l WHERE l.edition = 'latest'
