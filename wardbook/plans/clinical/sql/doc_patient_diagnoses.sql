SELECT subject_id, given.icd9_code, given.short_title, given.long_title
FROM patient_docs, unnest(admissions) AS a(admission), unnest(admission.diagnoses_icd) AS d(given)
WHERE subject_id = 10006
