-- Each member's sessions merged into visits where they overlap or touch, then cut at midnight.
WITH marked AS (
    SELECT *, (session_start <= max(session_end) OVER (
                   PARTITION BY member_id ORDER BY session_start, session_end
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE AS opens_visit
    FROM (SELECT DISTINCT member_id, session_start, session_end FROM sessions
          WHERE member_id IS NOT NULL AND session_end > session_start)
),
visits AS (
    SELECT member_id, min(session_start) AS began, max(session_end) AS ended
    FROM (SELECT *, sum(opens_visit::INT) OVER (
                        PARTITION BY member_id ORDER BY session_start, session_end) AS visit_no
          FROM marked)
    GROUP BY member_id, visit_no
)
SELECT member_id, usage_date, greatest(began, usage_date::TIMESTAMP) AS piece_start,
       least(ended, (usage_date + 1)::TIMESTAMP) AS piece_end
FROM (SELECT *,
             began::DATE + unnest(generate_series(0, ended::DATE - began::DATE))::INT AS usage_date
      FROM visits)
WHERE piece_end > piece_start
