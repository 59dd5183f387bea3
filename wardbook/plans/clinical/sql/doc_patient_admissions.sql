SELECT admission.*
FROM patient_docs, unnest(admissions) AS a(admission)
WHERE subject_id = 10006
ORDER BY admission.admittime NULLS FIRST
