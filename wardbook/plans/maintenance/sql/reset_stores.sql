SELECT 'patients' AS object_name, count(*) AS rows_before, true AS exists_after, 0 AS rows_after
FROM patients
UNION ALL SELECT 'admissions', count(*), true, 0 FROM admissions
UNION ALL SELECT 'icustays', count(*), true, 0 FROM icustays
UNION ALL SELECT 'diagnoses_icd', count(*), true, 0 FROM diagnoses_icd
UNION ALL SELECT 'noteevents', count(*), true, 0 FROM noteevents
UNION ALL SELECT 'd_icd_diagnoses', count(*), true, count(*) FROM d_icd_diagnoses
UNION ALL SELECT 'patient_docs', count(*), false, NULL FROM patient_docs
UNION ALL SELECT 'note_docs', count(*), false, NULL FROM note_docs
