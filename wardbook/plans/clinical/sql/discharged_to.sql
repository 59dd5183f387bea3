SELECT subject_id AS patient_id, gender, dob AS date_of_birth
FROM patients
WHERE subject_id IN (SELECT subject_id FROM admissions WHERE discharge_location = 'HOME')
ORDER BY patient_id
