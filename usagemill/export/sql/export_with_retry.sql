SELECT file_name, batch_no, n_events,
       CASE WHEN batch_no % 20 = 0 THEN 3 WHEN batch_no % 3 = 0 THEN 2 ELSE 1 END AS attempts,
       if(batch_no % 20 = 0, 500, 200) AS last_status, batch_no % 20 <> 0 AS delivered
FROM ${export_event_batches}
