-- streaming ranked words over the de-duplicated line feed.
WITH messages AS (
    SELECT msg_id, min(source) AS source, min(seq) AS seq, min(sent_at) AS sent_at,
           min(received_at) AS first_received_at, min(line) AS line, count(*)::BIGINT AS copies
    FROM line_feed GROUP BY msg_id
)
, kept AS (
    SELECT *, coalesce(list_position(norm, '') - 1, len(norm)) AS kept
    FROM (SELECT list_transform(raw, lambda w: lower(regexp_replace(w, '^[\x00-\x20]+|[\x00-\x20]+\z|[?();_:,!''"\-]|ly|ed|ing|ness', '', 'g'))) AS norm
          FROM (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS raw FROM messages WHERE line IS NOT NULL))
),
counts AS (SELECT norm[i] AS word, count(*)::BIGINT AS n FROM (SELECT *, unnest(range(1, kept + 1)) AS i FROM kept) GROUP BY 1)
SELECT row_number() OVER (ORDER BY n DESC, word DESC)::BIGINT AS rank, n, word FROM counts
