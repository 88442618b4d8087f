SELECT file_name, count(*) FILTER (status = 'ok') AS n_events,
       count(*) FILTER (status <> 'ok') AS n_invalid,
       ceil(n_events / 10)::BIGINT AS n_batches,
       min(line_no) FILTER (status <> 'ok') AS first_invalid_line
FROM event_csv_lines LEFT JOIN ${source_csv_events} USING (file_name, line_no)
GROUP BY file_name
