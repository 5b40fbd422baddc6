WITH derived AS (
    SELECT monitor_id AS target_id,
        list(monitor_id) OVER (
            PARTITION BY road_id, direction ORDER BY if(direction = 'up', position_km, -position_km), monitor_id
            ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING
        ) AS neighbors
    FROM {{placed_sites}}
)
SELECT d.target_id, d.neighbors,
    CASE
        WHEN c.target_id IS NULL THEN 'new'
        WHEN list_sort(list_distinct(c.neighbors)) = list_sort(d.neighbors) THEN 'same'
        ELSE 'different'
    END AS status
FROM derived d LEFT JOIN monitor_relations c ON c.target_id = d.target_id
