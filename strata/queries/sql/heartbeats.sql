SELECT DISTINCT * FROM metric_samples WHERE metric = 'up' AND label_set = '' AND reading IS NOT NULL
