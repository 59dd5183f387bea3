SELECT subject_id, gender, dob, count(*) AS icu_stay_count
FROM patient_docs, unnest(admissions) AS a(admission), unnest(admission.icustays)
GROUP BY ALL
HAVING icu_stay_count > 1
