SELECT insert_id, user_id, first(event_type ORDER BY loaded_at, feature) AS event_type, time,
       first(feature ORDER BY loaded_at, feature) AS feature,
       count(*) AS n_rows, count(DISTINCT (feature, event_name)) AS n_variants
FROM ${exportable_events}
GROUP BY insert_id, user_id, time
