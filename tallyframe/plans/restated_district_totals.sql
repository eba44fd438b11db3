WITH newest AS (SELECT office, max(revision) AS revision FROM office_exports GROUP BY office),
fields AS (
    SELECT string_split(line, separator) AS f
    FROM office_exports JOIN newest USING (office, revision)
)
-- Four fields and a number in the fourth leave no trailing empty field that could matter.
SELECT f[1] AS district, CAST(sum(CAST(f[4] AS BIGINT)) AS BIGINT) AS total, count(*) AS lines
FROM fields
WHERE f[1] <> 'Code for district' AND regexp_full_match(coalesce(f[4], ''), '[+-]?[0-9]+')
GROUP BY f[1]
