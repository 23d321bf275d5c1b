SELECT
    response_id,
    coalesce(refusal, if(is_landed, 'landed', 'duplicate')) AS outcome,
    if(refusal IS NULL, payload_sha256, NULL) AS payload_sha256,
    CASE WHEN is_landed THEN format(
        'shop/{0}/snapshot_date={1}/ingestion_ts={2}/{0}_{1}_{2}.json',
        source_domain, snapshot_date, epoch_us(requested_at) // 1000
    ) END AS object_key
FROM checked_responses
LEFT JOIN (SELECT response_id, true AS is_landed FROM landed_responses) USING (response_id)
