-- Raw word totals over all non-hidden files, as the merged kept table holds them.
SELECT word, count(*)::BIGINT AS n
FROM (
    SELECT unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word
    FROM text_files
    WHERE left(name, 1) NOT IN ('_', '.') AND body IS NOT NULL
)
GROUP BY word
