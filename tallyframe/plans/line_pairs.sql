-- Unordered neighbour pairs per line, with bridges (pos 0) from the carry.
WITH text_lines AS (
-- Numbered lines of every non-hidden file: line ends CRLF, CR or LF; a final line end adds no line.
WITH files AS (
    SELECT file_id,
           regexp_split_to_array(regexp_replace(body, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n') AS lines
    FROM text_files
    WHERE left(name, 1) NOT IN ('_', '.') AND body IS NOT NULL AND body <> ''
)
SELECT file_id, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
FROM files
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
    SELECT file_id, line_no, i::INTEGER AS pos, least(t[i], t[i + 1]) AS w1, greatest(t[i], t[i + 1]) AS w2
    FROM (SELECT *, unnest(range(1, kept)) AS i FROM info)
    UNION ALL
    SELECT file_id, line_no, 0 AS pos, least(carry, first), greatest(carry, first)
    FROM carried WHERE first IS NOT NULL AND carry IS NOT NULL AND carry <> ''
)
SELECT file_id, line_no, pos, w1, w2 FROM pairs
