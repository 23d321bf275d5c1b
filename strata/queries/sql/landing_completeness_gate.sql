SELECT source_domain, count(object_key) AS n_objects, count(object_key) > 0 AS is_present
FROM (VALUES ('products'), ('users'), ('carts')) AS expected(source_domain)
LEFT JOIN landing_objects ON starts_with(object_key, 'shop/' || source_domain || '/') AND ends_with(object_key, '.json')
GROUP BY source_domain
