-- pair association over unordered neighbour pair counts.
WITH files AS (
    SELECT file_id, dir, modified_at, body FROM text_files WHERE left(name, 1) NOT IN ('_', '.')
),
text_lines AS (
    SELECT file_id, dir, modified_at, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
    FROM (SELECT *, regexp_split_to_array(regexp_replace(body, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n') AS lines
          FROM files WHERE body IS NOT NULL AND body <> '')
),
kept AS (
    SELECT *, coalesce(list_position(norm, '') - 1, len(norm)) AS kept
    FROM (SELECT *, list_transform(raw, lambda w: lower(regexp_replace(w, '^[\x00-\x20]+|[\x00-\x20]+\z|[?();_:,!''"\-]|ly|ed|ing|ness', '', 'g'))) AS norm
          FROM (SELECT *, regexp_extract_all(line, '[^ \t\n\r\f]+') AS raw FROM text_lines))
),
counted AS (
    SELECT file_id, dir, modified_at, line_no, i::INTEGER AS pos, raw[i] AS raw, norm[i] AS word
    FROM (SELECT *, unnest(range(1, kept + 1)) AS i FROM kept)
),
split AS (
    SELECT file_id, line_no,
           list_transform(string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'), ' '),
                          lambda w: lower(regexp_replace(w, '^[\x00-\x20]+|[\x00-\x20]+\z|[?();_:,!''"\-]|ly|ed|ing|ness', '', 'g'))) AS t
    FROM text_lines
),
info AS (
    SELECT file_id, line_no, t,
           coalesce(list_position(t, '') - 1, len(t)) AS kept,
           CASE WHEN len(t) = 1 OR list_position(t, '') IS NULL THEN t[len(t)] END AS upd,
           CASE WHEN len(t) >= 2 AND t[1] <> '' THEN t[1] END AS first
    FROM split
),
carried AS (
    SELECT *, last_value(upd IGNORE NULLS) OVER (
               PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS carry
    FROM info
),
pairs AS (
    SELECT least(t[i], t[i + 1]) AS w1, greatest(t[i], t[i + 1]) AS w2
    FROM (SELECT *, unnest(range(1, kept)) AS i FROM info)
    UNION ALL
    SELECT least(carry, first), greatest(carry, first)
    FROM carried WHERE first IS NOT NULL AND carry IS NOT NULL AND carry <> ''
),
pair_counts AS (SELECT w1, w2, count(*)::BIGINT AS n FROM pairs GROUP BY w1, w2)
, sides AS (
    SELECT word, sum(n) AS c FROM (SELECT w1 AS word, n FROM pair_counts UNION ALL SELECT w2, n FROM pair_counts) GROUP BY word
),
total AS (SELECT sum(n)::DOUBLE AS p FROM pair_counts)
SELECT w1, w2, n, ln((n / (SELECT p FROM total)) / ((s1.c / (2 * (SELECT p FROM total))) * (s2.c / (2 * (SELECT p FROM total))))) AS pmi
FROM pair_counts JOIN sides s1 ON s1.word = w1 JOIN sides s2 ON s2.word = w2 WHERE n >= 5
