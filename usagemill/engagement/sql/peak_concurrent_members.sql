WITH levels AS (
    SELECT usage_date, instant, (sum(step) OVER (PARTITION BY usage_date ORDER BY instant))::BIGINT
               AS level
    FROM (SELECT usage_date, unnest([piece_start, piece_end]) AS instant, unnest([1, -1]) AS step
          FROM ${visit_pieces})
)
SELECT usage_date, max(level) AS peak_members,
       first(instant ORDER BY level DESC, instant) AS peak_at
FROM levels
GROUP BY usage_date
