-- new words by day over the counted words of the text files.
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
)
, firsts AS (SELECT word, min(CAST(modified_at AS DATE)) AS day FROM counted GROUP BY word),
days AS (SELECT CAST(modified_at AS DATE) AS day, count(*)::BIGINT AS files FROM files GROUP BY 1)
SELECT day, files, (SELECT count(*) FROM firsts f WHERE f.day = days.day)::BIGINT AS new_words FROM days
