WITH RECURSIVE links AS {{network_links}}, reach AS (
    SELECT src AS monitor_id, dst AS reached FROM links
    UNION
    SELECT monitor_id, dst FROM reach JOIN links ON src = reached
)
SELECT monitor_id, min(reached) AS component_id, count(*) AS n_monitors, count(target_id) AS n_targets
FROM reach
LEFT JOIN monitor_relations ON target_id = reached
GROUP BY monitor_id
