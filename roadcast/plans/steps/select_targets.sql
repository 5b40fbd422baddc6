SELECT * FROM monitor_relations WHERE len([entry FOR entry IN neighbors IF entry = target_id]) = 1
