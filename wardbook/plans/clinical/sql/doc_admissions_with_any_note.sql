SELECT DISTINCT subject_id, hadm_id
FROM note_docs
WHERE category IN ('Radiology', 'ECG')
