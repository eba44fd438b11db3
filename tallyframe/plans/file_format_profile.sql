-- file format profile over the counted words of the text files.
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
SELECT file_id,
       CASE (contains(body, chr(13) || chr(10))::INT + regexp_matches(body, '\r([^\n]|\z)')::INT + regexp_matches(body, '(^|[^\r])\n')::INT)
            WHEN 0 THEN 'none' WHEN 1 THEN
                CASE WHEN contains(body, chr(13) || chr(10)) THEN 'CRLF' WHEN regexp_matches(body, '\r([^\n]|\z)') THEN 'CR' ELSE 'LF' END
            ELSE 'mixed' END AS line_end,
       regexp_matches(body, '[\r\n]\z') AS final_line_end,
       (SELECT count(*) FROM text_lines l WHERE l.file_id = f.file_id)::BIGINT AS lines,
       length(regexp_replace(body, '[\x00-\x7F]+', '', 'g'))::BIGINT AS non_ascii,
       coalesce((SELECT max(length(line)) FROM text_lines l WHERE l.file_id = f.file_id), 0)::INTEGER AS max_line_chars
FROM files f WHERE body IS NOT NULL
