WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, is_item
    FROM (SELECT *, false AS is_item FROM documents
          UNION ALL BY NAME SELECT *, true AS is_item FROM benchmark)
), windows AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 10) AS size, unnest([
               array_to_string(words[i:i + 9], ' ')
               FOR i IN generate_series(1, greatest(len(words) - 9, 1))
           ]) AS passage
    FROM worded
    WHERE is_item AND len(words) > 0
), passages AS (
    SELECT doc_id, size, unnest([
               {'start': i, 'passage': array_to_string(words[i:i + size - 1], ' ')}
               FOR i IN generate_series(1, len(words) - size + 1)
           ], recursive := true)
    FROM worded, (SELECT DISTINCT size FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, list_unique(flatten(list(range(start, start + size))))::BIGINT AS n_hit,
           list_sort(list_distinct(list(item))) AS items
    FROM passages JOIN windows USING (size, passage)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
