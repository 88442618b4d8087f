SELECT file_name, batch_no, count(*)::INT AS n_events,
       min(line_no) AS first_line, max(line_no) AS last_line,
       list({'user_id': user_id, 'event_type': event_type, 'time': time, 'insert_id': insert_id,
             'event_properties': {'feature': feature}} ORDER BY line_no) AS events
FROM (SELECT *, (row_number() OVER (PARTITION BY file_name ORDER BY line_no) + 9) // 10 AS batch_no
      FROM ${valid_records})
GROUP BY file_name, batch_no
