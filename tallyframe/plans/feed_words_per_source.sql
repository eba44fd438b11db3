-- feed words per source over the de-duplicated line feed.
WITH messages AS (
    SELECT msg_id, min(source) AS source, min(seq) AS seq, min(sent_at) AS sent_at,
           min(received_at) AS first_received_at, min(line) AS line, count(*)::BIGINT AS copies
    FROM line_feed GROUP BY msg_id
)
SELECT source, word, count(*)::BIGINT AS n FROM (SELECT source, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM messages WHERE line IS NOT NULL) GROUP BY source, word
