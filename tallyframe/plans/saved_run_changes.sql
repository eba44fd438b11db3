WITH rows AS (
    SELECT run_dir,
           regexp_replace(line, '\t[^\t]*$', '') AS key,
           CAST(regexp_extract(line, '[^\t]*$') AS BIGINT) AS total
    FROM saved_totals
    WHERE substr(file_name, 1, 1) NOT IN ('_', '.')
),
totals AS (SELECT run_dir, key, CAST(sum(total) AS BIGINT) AS n FROM rows GROUP BY ALL),
runs AS (
    SELECT run_dir, lag(run_dir) OVER (PARTITION BY split_part(run_dir, '-', 1) ORDER BY run_dir) AS previous_dir
    FROM (SELECT DISTINCT run_dir FROM totals)
),
new AS (SELECT run_dir, previous_dir, key, n FROM totals JOIN runs USING (run_dir) WHERE previous_dir IS NOT NULL),
old AS (
    SELECT runs.run_dir, runs.previous_dir, key, n
    FROM totals JOIN runs ON totals.run_dir = runs.previous_dir
)
SELECT coalesce(new.run_dir, old.run_dir) AS run_dir,
       coalesce(new.previous_dir, old.previous_dir) AS previous_dir,
       coalesce(new.key, old.key) AS key,
       old.n AS old_n,
       new.n AS new_n,
       CASE WHEN old.n IS NULL THEN 'added' WHEN new.n IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM new FULL JOIN old ON new.run_dir = old.run_dir AND new.key = old.key
WHERE old.n IS DISTINCT FROM new.n
