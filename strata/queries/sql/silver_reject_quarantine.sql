SELECT source_domain, record_no, 0 AS entry_no, reason, id, snapshot_date, batch_id
FROM judged_records
WHERE reason IS NOT NULL
UNION ALL
SELECT source_domain, record_no, entry_no::INT, if(entry.productid IS NULL, 'null_product', 'bad_quantity'), id,
    snapshot_date, batch_id
FROM (SELECT *, unnest(products) AS entry, generate_subscripts(products, 1) AS entry_no FROM judged_records
    WHERE reason IS NULL)
WHERE entry.productid IS NULL OR coalesce(entry.quantity, 0) <= 0
