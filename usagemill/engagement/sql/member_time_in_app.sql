SELECT member_id, usage_date, count(*) AS n_visits,
       sum(epoch_us(piece_end) - epoch_us(piece_start)) / 1e6 AS seconds_in_app
FROM ${visit_pieces}
GROUP BY member_id, usage_date
