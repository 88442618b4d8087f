SELECT (row_number() OVER (ORDER BY
            CASE section WHEN 'rows' THEN 2 * item_no WHEN 'top_feature' THEN 3 ELSE 5 END, item_no
       ))::INT AS line_no,
       CASE section
            WHEN 'rows' THEN '  ' || label || ' rows'
            WHEN 'top_feature' THEN '    ' || item || repeat(' ', 30 - length(item))
                                    || '  ' || repeat(' ', 6 - length(label)) || label
            ELSE '    ' || rpad(item || ':', 5, ' ') || label END AS line
FROM ${usage_summary_report}
