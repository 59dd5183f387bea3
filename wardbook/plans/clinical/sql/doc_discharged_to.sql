SELECT DISTINCT subject_id AS patient_id, gender, dob AS date_of_birth
FROM patient_docs, unnest(admissions) AS a(admission)
WHERE admission.discharge_location = 'HOME'
ORDER BY patient_id
