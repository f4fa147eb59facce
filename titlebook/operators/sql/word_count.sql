SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
GROUP BY word
