-- streaming ranked pairs over the de-duplicated line feed.
WITH messages AS (
    SELECT msg_id, min(source) AS source, min(seq) AS seq, min(sent_at) AS sent_at,
           min(received_at) AS first_received_at, min(line) AS line, count(*)::BIGINT AS copies
    FROM line_feed GROUP BY msg_id
)
, split AS (
    SELECT source, seq,
           list_transform(string_split(regexp_replace(coalesce(line, ''), '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'), ' '),
                          lambda w: lower(regexp_replace(w, '^[\x00-\x20]+|[\x00-\x20]+\z|[?();_:,!''"\-]|ly|ed|ing|ness', '', 'g'))) AS t
    FROM messages
),
info AS (
    SELECT source, seq, t,
           coalesce(list_position(t, '') - 1, len(t)) AS kept,
           CASE WHEN len(t) = 1 OR list_position(t, '') IS NULL THEN t[len(t)] END AS upd,
           CASE WHEN len(t) >= 2 AND t[1] <> '' THEN t[1] END AS first
    FROM split
),
carried AS (
    SELECT *, last_value(upd IGNORE NULLS) OVER (
               PARTITION BY source ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS carry
    FROM info
),
pairs AS (
    SELECT least(t[i], t[i + 1]) AS w1, greatest(t[i], t[i + 1]) AS w2
    FROM (SELECT *, unnest(range(1, kept)) AS i FROM info)
    UNION ALL
    SELECT least(carry, first), greatest(carry, first)
    FROM carried WHERE first IS NOT NULL AND carry IS NOT NULL AND carry <> ''
)
SELECT row_number() OVER (ORDER BY n DESC, w1 DESC, w2 DESC)::BIGINT AS rank, n, w1, w2
FROM (SELECT w1, w2, count(*)::BIGINT AS n FROM pairs GROUP BY w1, w2)
