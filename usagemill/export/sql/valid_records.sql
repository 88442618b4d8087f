-- The CSV records that can be sent, with the fields of their payload.
SELECT *, member_id AS user_id, event_name AS event_type,
       epoch_ms(try_cast(event_date[1:19] AS TIMESTAMP))
           - if(event_date[20:20] = '-', -60000, 60000) * coalesce(
               60 * try_cast(event_date[21:22] AS INT) + try_cast(event_date[24:25] AS INT), 0)
           AS time,
       concat_ws('_', member_id, event_date, feature, event_name) AS insert_id
FROM ${source_csv_events}
WHERE status = 'ok'
