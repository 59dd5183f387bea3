SELECT count(*) AS total_patients
FROM patients
