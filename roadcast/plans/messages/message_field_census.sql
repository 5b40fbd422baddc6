SELECT member, count(*) AS n_messages, count(*) - count(value) AS n_null, count(DISTINCT producer_id) AS n_producers,
    min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM {{message_members}}
GROUP BY member
