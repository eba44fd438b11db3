-- ballot fields over ballot CSV lines.
WITH parsed AS (
    SELECT line_id, file_name, line_no, line, fields,
           coalesce(fields[1] = 'Code for district', false) AS is_header,
           fields[1] AS district, fields[4] AS people_text
    FROM (SELECT *, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+\z', '') = '' THEN []::VARCHAR[]
                         ELSE string_split(regexp_replace(line, ',+\z', ''), ',') END AS fields
          FROM ballot_lines)
),
checked AS (
    SELECT *, CASE WHEN is_header THEN NULL
                   WHEN len(fields) < 4 THEN 'short'
                   WHEN NOT coalesce(regexp_full_match(people_text, '[+-]?[0-9]+'), false) THEN 'bad_people' END AS reason
    FROM parsed
),
rows AS (
    SELECT line_id, file_name, district, people_text::BIGINT AS people
    FROM checked WHERE NOT is_header AND reason IS NULL
),
totals AS (
    SELECT district, sum(people)::BIGINT AS total, count(*)::BIGINT AS lines FROM rows GROUP BY district
)
SELECT line_id, district, people FROM rows
