WITH used AS (SELECT DISTINCT member_id, week_start, feature FROM ${dated_events}),
counted AS (SELECT *, count(*) OVER (PARTITION BY feature) AS n_weeks FROM used)
SELECT a.feature AS feature_a, b.feature AS feature_b,
       count(*) AS weeks_both, a.n_weeks AS weeks_a, b.n_weeks AS weeks_b,
       count(*) / (a.n_weeks + b.n_weeks - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT (member_id, week_start)) FROM used)
           / (a.n_weeks * b.n_weeks) AS lift
FROM counted a JOIN counted b USING (member_id, week_start)
WHERE a.feature < b.feature
GROUP BY a.feature, b.feature, a.n_weeks, b.n_weeks
