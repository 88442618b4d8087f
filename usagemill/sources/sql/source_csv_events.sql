WITH split AS (
    SELECT file_name, line_no, line_text,
           line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
               list_transform(
                   regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                   lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
           END AS fields
    FROM event_csv_lines
),
shaped AS (
    SELECT r.file_name, r.line_no, h.fields AS header,
           CASE WHEN len(r.fields) = len(h.fields) THEN r.fields END AS fields
    FROM split r JOIN split h ON h.file_name = r.file_name AND h.is_header
    WHERE NOT r.is_header AND r.line_text <> ''
),
named AS (
    SELECT file_name, line_no, fields IS NULL AS is_malformed,
           nullif(fields[list_position(header, 'member_id')], '') AS member_id,
           nullif(fields[list_position(header, 'event_date')], '') AS event_date,
           nullif(fields[list_position(header, 'feature')], '') AS feature,
           nullif(fields[list_position(header, 'event_name')], '') AS event_name
    FROM shaped
)
SELECT file_name, line_no, member_id, event_date, feature, event_name,
       CASE WHEN is_malformed THEN 'malformed'
            WHEN (member_id || event_date || feature || event_name) IS NULL THEN 'missing_field'
            WHEN regexp_full_match(
                     event_date, '\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?)?')
                 AND event_date[1:4] > '0000' AND try_cast(event_date[1:10] AS DATE) IS NOT NULL
                 AND event_date[12:13] < '24' AND event_date[15:16] < '60'
                 AND event_date[18:19] < '60'
                 AND event_date[21:22] < '24' AND event_date[24:25] < '60' THEN 'ok'
            ELSE 'bad_date' END AS status
FROM named
