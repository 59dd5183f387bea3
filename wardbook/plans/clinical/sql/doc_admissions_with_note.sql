SELECT DISTINCT subject_id, gender, hadm_id
FROM note_docs JOIN patient_docs USING (subject_id)
WHERE category = 'Radiology'
