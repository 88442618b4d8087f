WITH uses AS (
    SELECT DISTINCT member_id, feature, date_trunc('week', event_date)::DATE AS week_start,
           date_trunc('week', loaded_at)::DATE AS load_week
    FROM feature_events
    WHERE member_id IS NOT NULL AND feature IS NOT NULL
), known AS (
    SELECT *, min(week_start) OVER (PARTITION BY valid_from, member_id, feature) AS first_week
    FROM uses JOIN (SELECT DISTINCT load_week AS valid_from FROM uses) ON load_week <= valid_from
), builds AS (
    SELECT week_start, feature, valid_from,
           [count(DISTINCT member_id),
            count(DISTINCT member_id) FILTER (first_week = week_start),
            count(DISTINCT member_id) FILTER (first_week < week_start)] AS counts
    FROM known
    GROUP BY week_start, feature, valid_from
), revisions AS (
    FROM builds
    QUALIFY counts IS DISTINCT FROM
            lag(counts) OVER (PARTITION BY week_start, feature ORDER BY valid_from)
)
SELECT week_start, feature, (row_number() OVER entry)::INT AS revision_no, valid_from,
       lead(valid_from) OVER entry AS superseded_in,
       counts[1] AS unique_users, counts[2] AS new_adopters, counts[3] AS repeat_users
FROM revisions
WINDOW entry AS (PARTITION BY week_start, feature ORDER BY valid_from)
