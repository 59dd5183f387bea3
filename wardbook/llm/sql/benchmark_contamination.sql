WITH texts AS (
  SELECT id, is_item, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL SELECT item_id, true, text FROM benchmark)),
patterns AS (
  SELECT id AS item_id, size, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
  FROM (SELECT *, least(len(words), 13) AS size FROM texts WHERE is_item AND len(words) > 0)),
runs AS (
  SELECT id AS doc_id, unnest(range(1, len(words) - size + 2)) AS place,
    unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
  FROM texts, (SELECT DISTINCT size FROM patterns) WHERE NOT is_item),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + size)) AS word FROM runs JOIN patterns USING (run))
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
  sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
  n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits ON id = hits.doc_id
GROUP BY id, n_words
