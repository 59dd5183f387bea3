WITH chosen AS (
  SELECT subject_id FROM patients WHERE dod < TIMESTAMP '2153-01-01'
  UNION SELECT subject_id FROM patient_docs WHERE dod < TIMESTAMP '2153-01-01'
), theirs AS (
  SELECT hadm_id FROM admissions SEMI JOIN chosen USING (subject_id)
  UNION SELECT unnest(admissions).hadm_id FROM patient_docs SEMI JOIN chosen USING (subject_id)
), held AS (
  SELECT 'patients' AS object_name, subject_id, NULL::BIGINT AS hadm_id FROM patients
  UNION ALL SELECT 'admissions', subject_id, NULL FROM admissions
  UNION ALL SELECT 'patient_docs', subject_id, NULL FROM patient_docs
  UNION ALL SELECT 'icustays', subject_id, hadm_id FROM icustays
  UNION ALL SELECT 'diagnoses_icd', subject_id, hadm_id FROM diagnoses_icd
  UNION ALL SELECT 'noteevents', subject_id, hadm_id FROM noteevents
  UNION ALL SELECT 'note_docs', subject_id, hadm_id FROM note_docs
), judged AS (
  SELECT *, coalesce(subject_id IN (FROM chosen) OR hadm_id IN (FROM theirs), false) AS goes FROM held
)
SELECT object_name, subject_id,
  count(*) FILTER (goes) AS deleted_rows, count(*) FILTER (NOT goes) AS kept_rows
FROM judged GROUP BY ALL
