SELECT subject_id AS patient_id, count(*) AS number_of_admissions
FROM patient_docs, unnest(admissions)
GROUP BY ALL
ORDER BY number_of_admissions DESC, patient_id
