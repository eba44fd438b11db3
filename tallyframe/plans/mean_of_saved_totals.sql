-- Mean of the group totals of each result folder.
WITH visible AS (
    SELECT run_dir, file_name, line_no, line FROM saved_totals WHERE left(file_name, 1) NOT IN ('.', '_')
),
parsed AS (
    SELECT run_dir, file_name, line_no,
           CASE WHEN NOT contains(line, chr(9)) OR NOT regexp_full_match(regexp_extract(line, '[^\t]*\z'), '[+-]?[0-9]+')
                THEN error('malformed result line') ELSE left(line, length(line) - length(regexp_extract(line, '[^\t]*\z')) - 1) END AS key,
           regexp_extract(line, '[^\t]*\z')::BIGINT AS total
    FROM visible
),
keys AS (SELECT run_dir, key, sum(total)::BIGINT AS n FROM parsed GROUP BY run_dir, key)
SELECT run_dir, count(*)::BIGINT AS groups, sum(n)::BIGINT AS total, sum(n)::DOUBLE / count(*) AS mean FROM keys GROUP BY run_dir
