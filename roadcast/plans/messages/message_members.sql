-- Every top-level member of every message that is a JSON object.
SELECT * EXCLUDE (entry), entry.key AS member, entry.value AS value
FROM (
    SELECT message_id, producer_id, arrived_at, unnest(map_entries(object::JSON::MAP(VARCHAR, VARCHAR))) AS entry
    FROM {{inspected_messages}}
)
