SELECT subject_id, gender, dob, admission.insurance
FROM patient_docs, unnest(admissions) AS a(admission)
WHERE admission.insurance = 'Private'
