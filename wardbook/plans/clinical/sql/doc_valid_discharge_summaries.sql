SELECT DISTINCT subject_id, hadm_id, dob
FROM note_docs JOIN patient_docs USING (subject_id)
WHERE category = 'Discharge summary' AND iserror IS DISTINCT FROM 1
