SELECT feature, date_trunc('week', first_event_date)::DATE AS adoption_week,
       count(DISTINCT member_id) AS adopters,
       count(DISTINCT member_id) FILTER (age BETWEEN 6 AND 8) AS returned_d7,
       count(DISTINCT member_id) FILTER (age BETWEEN 28 AND 32) AS returned_d30,
       count(DISTINCT member_id) FILTER (age BETWEEN 88 AND 92) AS returned_d90,
       returned_d7 / adopters AS return_d7,
       returned_d30 / adopters AS return_d30,
       returned_d90 / adopters AS return_d90
FROM (SELECT *, event_date - first_event_date AS age FROM ${events_with_first_use})
WHERE event_date IS NOT NULL
GROUP BY feature, adoption_week
