-- feed dedup over the de-duplicated line feed.
WITH messages AS (
    SELECT msg_id, min(source) AS source, min(seq) AS seq, min(sent_at) AS sent_at,
           min(received_at) AS first_received_at, min(line) AS line, count(*)::BIGINT AS copies
    FROM line_feed GROUP BY msg_id
)
SELECT msg_id, source, seq, sent_at, first_received_at, line, copies FROM messages
