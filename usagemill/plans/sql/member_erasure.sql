WITH other_events AS (FROM feature_events ANTI JOIN erasure_requests USING (member_id)),
other_members AS (FROM members ANTI JOIN erasure_requests USING (member_id)),
other_metrics AS (FROM daily_metrics ANTI JOIN erasure_requests USING (member_id)),
remaining AS (
    WITH feature_events AS (FROM other_events), members AS (FROM other_members),
         daily_metrics AS (FROM other_metrics)
    FROM ${both_fact_tables}
)
SELECT r.model, r.week_start, r.feature, r.plan_type, r.acquisition_channel, r.n_members,
       e.n_members - r.n_members AS n_erased, r.new_adopters, r.repeat_users,
       r.active_d7, r.active_d30, r.active_d90, r.retention_d7, r.retention_d30, r.retention_d90
FROM remaining r
JOIN ${both_fact_tables} e
  ON (r.model, r.week_start, r.feature, r.plan_type, r.acquisition_channel)
     IS NOT DISTINCT FROM (e.model, e.week_start, e.feature, e.plan_type, e.acquisition_channel)
