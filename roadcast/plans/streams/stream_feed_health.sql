SELECT producer_id, to_timestamp(floor(epoch(arrived_at) / 300) * 300) AS period_start, count(*) AS n_messages,
    count(reason) AS n_invalid, count(*) FILTER (arrived_at > sent_at + INTERVAL 2 MINUTE) AS n_late,
    count(*) FILTER (sent_at > arrived_at) AS n_ahead, count(*) - count(sent_at) AS n_untimed
FROM {{inspected_messages}}
GROUP BY producer_id, period_start
