SELECT * FROM monitor_sites WHERE road_id IS NOT NULL AND isfinite(position_km) AND direction IN ('up', 'down')
