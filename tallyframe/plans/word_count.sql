-- Raw words (runs of characters other than space, tab, LF, CR, FF) of non-hidden files, counted.
SELECT word, count(*)::BIGINT AS n
FROM (
    SELECT unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word
    FROM text_files
    WHERE left(name, 1) NOT IN ('_', '.') AND body IS NOT NULL
)
GROUP BY word
