SELECT file_name, line_no, event_date, time FROM ${valid_records}
