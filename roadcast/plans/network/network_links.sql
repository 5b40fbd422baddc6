-- Links in both directions, and from every monitor to itself.
WITH listed AS {{listed_monitors}}
SELECT target_id AS src, monitor_id AS dst FROM listed
UNION SELECT monitor_id, target_id FROM listed
UNION SELECT monitor_id, monitor_id FROM listed
UNION SELECT target_id, target_id FROM monitor_relations
