SELECT count(*) AS diagnosis_count, given.short_title, given.long_title
FROM patient_docs, unnest(admissions) AS a(admission), unnest(admission.diagnoses_icd) AS d(given)
GROUP BY given.icd9_code, given.short_title, given.long_title
ORDER BY diagnosis_count DESC,
         given.icd9_code NULLS LAST, given.short_title NULLS LAST, given.long_title NULLS LAST
LIMIT 5
