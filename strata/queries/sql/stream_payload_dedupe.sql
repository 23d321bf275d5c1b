SELECT response_id, source_domain, snapshot_date, received_at, payload_sha256 FROM landed_responses
