SELECT 'patients' AS table_name, form, 'subject_id' AS key_column, (SELECT count(*) FROM patients) AS row_count
FROM (VALUES ('ranges'), ('buckets')) forms (form)
UNION ALL SELECT 'admissions', 'ranges', 'subject_id', count(*) FROM admissions
UNION ALL SELECT 'admissions', 'buckets', 'hadm_id', count(*) FROM admissions
UNION ALL SELECT 'admissions', 'buckets', 'subject_id', count(DISTINCT (subject_id, discharge_location)) FROM admissions
UNION ALL SELECT 'icustays', 'ranges', 'subject_id', count(*) FROM icustays
UNION ALL SELECT 'icustays', 'buckets', 'subject_id', count(*) FROM icustays
UNION ALL SELECT 'icustays', 'buckets', 'hadm_id', count(DISTINCT hadm_id) FROM icustays
UNION ALL SELECT 'diagnoses_icd', 'ranges', 'subject_id', count(*) FROM diagnoses_icd
UNION ALL SELECT 'diagnoses_icd', 'buckets', 'hadm_id', count(DISTINCT (hadm_id, icd9_code, seq_num)) FROM diagnoses_icd
UNION ALL SELECT 'noteevents', 'ranges', 'hadm_id', count(*) FROM noteevents
UNION ALL SELECT 'noteevents', 'buckets', 'hadm_id', count(DISTINCT (hadm_id, category, iserror)) FROM noteevents
UNION ALL SELECT 'admissions', 'child_counts', 'subject_id', count(*) FROM admissions
UNION ALL SELECT 'admissions', 'note_kinds', 'subject_id', count(DISTINCT (a.row_id, n.category, n.iserror))
FROM admissions a JOIN noteevents n USING (hadm_id)
