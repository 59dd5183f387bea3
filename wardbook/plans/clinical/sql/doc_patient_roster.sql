SELECT subject_id AS patient_id, dob AS date_of_birth, gender
FROM patient_docs
ORDER BY patient_id
