-- feed source gaps over the de-duplicated line feed.
WITH messages AS (
    SELECT msg_id, min(source) AS source, min(seq) AS seq, min(sent_at) AS sent_at,
           min(received_at) AS first_received_at, min(line) AS line, count(*)::BIGINT AS copies
    FROM line_feed GROUP BY msg_id
)
SELECT source, count(DISTINCT seq)::BIGINT AS messages, max(seq) AS max_seq,
       (max(seq) - count(DISTINCT seq) FILTER (WHERE seq >= 1))::BIGINT AS missing, count(*)::BIGINT AS deliveries
FROM line_feed GROUP BY source
