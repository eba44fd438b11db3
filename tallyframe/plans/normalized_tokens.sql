-- Counted normalised words: one row per kept occurrence.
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
words AS (
    SELECT file_id, line_no,
           regexp_extract_all(line, '[^ \t\n\r\f]+') AS raw,
           list_transform(regexp_extract_all(line, '[^ \t\n\r\f]+'), lambda w: lower(regexp_replace(w, '^[\x00-\x20]+|[\x00-\x20]+\z|[?();_:,!''"\-]|ly|ed|ing|ness', '', 'g'))) AS norm
    FROM text_lines
),
kept AS (
    SELECT file_id, line_no, raw, norm,
           coalesce(list_position(norm, '') - 1, len(norm)) AS kept
    FROM words
),
counted AS (
    SELECT file_id, line_no, i::INTEGER AS pos, raw[i] AS raw, norm[i] AS word
    FROM (SELECT *, unnest(range(1, kept + 1)) AS i FROM kept)
)
SELECT file_id, line_no, pos, raw, word FROM counted
