WITH filings AS (
  SELECT unnest(admissions).hadm_id AS hadm_id, subject_id, generate_subscripts(admissions, 1)::INT AS position
  FROM patient_docs
  UNION ALL SELECT hadm_id, subject_id, NULL FROM note_docs)
SELECT hadm_id, subject_id,
  coalesce(list(position ORDER BY position) FILTER (position IS NOT NULL), []) AS positions,
  count(*) FILTER (position IS NULL) AS note_count
FROM filings WHERE hadm_id IS NOT NULL
GROUP BY hadm_id, subject_id
