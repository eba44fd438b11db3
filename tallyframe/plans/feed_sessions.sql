-- feed sessions over the de-duplicated line feed.
WITH messages AS (
    SELECT msg_id, min(source) AS source, min(seq) AS seq, min(sent_at) AS sent_at,
           min(received_at) AS first_received_at, min(line) AS line, count(*)::BIGINT AS copies
    FROM line_feed GROUP BY msg_id
)
, ordered AS (
    SELECT source, sent_at, coalesce(len(regexp_extract_all(line, '[^ \t\n\r\f]+')), 0) AS words,
           CASE WHEN lag(sent_at) OVER w IS NULL OR epoch_us(sent_at) - epoch_us(lag(sent_at) OVER w) >= 1800000000 THEN 1 ELSE 0 END AS start
    FROM messages WINDOW w AS (PARTITION BY source ORDER BY sent_at)
),
numbered AS (SELECT *, sum(start) OVER (PARTITION BY source ORDER BY sent_at ROWS UNBOUNDED PRECEDING) AS session FROM ordered)
SELECT source, min(sent_at) AS session_start, max(sent_at) AS session_end, count(*)::BIGINT AS messages, sum(words)::BIGINT AS words
FROM numbered GROUP BY source, session
