WITH notes AS (
  SELECT *, regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+') AS words FROM noteevents
), postings AS (
  SELECT row_id, subject_id, hadm_id, length, word, count(*)::DOUBLE AS f,
    count(*) OVER (PARTITION BY word)::DOUBLE AS n
  FROM (SELECT row_id, subject_id, hadm_id, len(words) AS length, lower(unnest(words)) AS word FROM notes)
  GROUP BY row_id, subject_id, hadm_id, length, word
), terms AS (
  SELECT DISTINCT search_text, lower(unnest(regexp_extract_all(search_text, '[A-Za-z0-9]+'))) AS word
  FROM (VALUES ('chest film'), ('left flank tender'), ('Oxygen weaned overnight')) searches (search_text)
)
SELECT search_text, row_id, subject_id, hadm_id, count(*)::INT AS matched_words,
  list_sum(list_sort(list(
    ln(1 + ((SELECT count(*) FROM notes) - n + 0.5) / (n + 0.5)) * 2.2 * f
      / (f + 1.2 * (0.25 + 0.75 * length / (SELECT avg(len(words)) FROM notes)))))) AS score
FROM postings JOIN terms USING (word) GROUP BY search_text, row_id, subject_id, hadm_id
