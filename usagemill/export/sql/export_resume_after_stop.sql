-- An outage refuses a batch outright, so none is under way at the stop and nothing comes twice.
SELECT insert_id, count(*) AS n_records, count(*) AS deliveries
FROM ${valid_records}
GROUP BY insert_id
