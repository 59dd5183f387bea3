-- Joining stays and diagnoses side by side is what counts a diagnosis once for each stay.
SELECT patients.subject_id, gender, dob,
       count(DISTINCT hadm_id) AS total_admissions,
       count(DISTINCT icustay_id) AS total_icu_stays,
       count(seq_num) AS total_diagnoses
FROM patients
LEFT JOIN admissions USING (subject_id)
LEFT JOIN icustays USING (hadm_id)
LEFT JOIN diagnoses_icd USING (hadm_id)
GROUP BY ALL
