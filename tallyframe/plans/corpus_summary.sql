-- corpus summary over the counted words of the text files.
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
, file_stats AS (
    SELECT dir, count(*)::BIGINT AS files, count(*) FILTER (WHERE body IS NULL)::BIGINT AS null_bodies,
           count(*) FILTER (WHERE body = '')::BIGINT AS empty_files, coalesce(sum(strlen(body)), 0)::BIGINT AS bytes
    FROM files GROUP BY dir
),
line_stats AS (
    SELECT dir, count(*)::BIGINT AS lines, sum(len(raw))::BIGINT AS raw_words, sum(kept)::BIGINT AS counted_words
    FROM kept GROUP BY dir
)
SELECT dir, files, null_bodies, empty_files, coalesce(lines, 0)::BIGINT AS lines, coalesce(raw_words, 0)::BIGINT AS raw_words,
       coalesce(counted_words, 0)::BIGINT AS counted_words, bytes
FROM file_stats LEFT JOIN line_stats USING (dir)
