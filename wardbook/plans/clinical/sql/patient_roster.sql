SELECT subject_id AS patient_id, dob AS date_of_birth, gender
FROM patients
ORDER BY patient_id
