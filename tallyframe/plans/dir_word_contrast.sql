-- dir word contrast over the counted words of the text files.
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
, per_dir AS (SELECT dir, word, count(*) AS n_dir FROM counted GROUP BY dir, word),
sizes AS (SELECT dir, sum(n_dir) AS size FROM per_dir GROUP BY dir),
corpus AS (SELECT word, sum(n_dir) AS n FROM per_dir GROUP BY word),
total AS (SELECT sum(n_dir) AS total FROM per_dir)
SELECT dir, word, n_dir::BIGINT AS n_dir, (n_dir::DOUBLE / size) / (n::DOUBLE / (SELECT total FROM total)) AS lift
FROM per_dir JOIN sizes USING (dir) JOIN corpus USING (word) WHERE n_dir >= 20
