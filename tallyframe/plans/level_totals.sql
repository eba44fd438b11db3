-- level totals over tax CSV lines.
WITH parsed AS (
    SELECT line_id, file_name, line_no, line, fields,
           coalesce(fields[2] = 'STATE', false) AS is_header,
           fields[2] AS state, fields[4] AS level_text, fields[5] AS amount_text,
           split_part(fields[5], '.', 1) AS tax_text
    FROM (SELECT *, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+\z', '') = '' THEN []::VARCHAR[]
                         ELSE string_split(regexp_replace(line, ',+\z', ''), ',') END AS fields
          FROM tax_lines)
),
checked AS (
    SELECT *, CASE WHEN is_header THEN NULL
                   WHEN len(fields) < 5 THEN 'short'
                   WHEN NOT coalesce(regexp_full_match(level_text, '[+-]?[0-9]+'), false) THEN 'bad_level'
                   WHEN NOT coalesce(regexp_full_match(tax_text, '[+-]?[0-9]+'), false) THEN 'bad_amount' END AS reason
    FROM parsed
),
rows AS (
    SELECT line_id, file_name, state, lower(state) AS state_key, level_text::INTEGER AS level,
           tax_text::BIGINT AS tax, amount_text
    FROM checked WHERE NOT is_header AND reason IS NULL
),
totals AS (
    SELECT state_key, level, min(state) AS state, sum(tax)::BIGINT AS total, count(*)::BIGINT AS lines
    FROM rows GROUP BY state_key, level
)
SELECT level, sum(tax)::BIGINT AS total, count(*)::BIGINT AS lines, count(DISTINCT state_key)::BIGINT AS states FROM rows GROUP BY level
