-- Every raw word of every line with its 1-based position.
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
words AS (SELECT file_id, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS raw FROM text_lines)
SELECT file_id, line_no, i::INTEGER AS pos, raw[i] AS token
FROM (SELECT *, unnest(range(1, len(raw) + 1)) AS i FROM words)
