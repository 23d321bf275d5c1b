WITH RECURSIVE accepted AS (
    SELECT *, row_number() OVER (PARTITION BY source_domain, snapshot_date, body ORDER BY received_at, response_id)
        AS turn
    FROM checked_responses
    WHERE refusal IS NULL
), chain AS (
    SELECT * FROM accepted WHERE turn = 1
    UNION ALL
    SELECT accepted.*
    FROM chain JOIN accepted USING (source_domain, snapshot_date, payload_sha256)
    WHERE accepted.received_at >= chain.received_at + INTERVAL 720 HOUR
    QUALIFY accepted.turn = min(accepted.turn) OVER (PARTITION BY chain.response_id)
)
SELECT * FROM chain
