SELECT count(given.icd9_code) AS diagnosis_count, short_title, long_title
FROM diagnoses_icd given LEFT JOIN d_icd_diagnoses entry USING (icd9_code)
GROUP BY entry.icd9_code, short_title, long_title
ORDER BY diagnosis_count DESC, entry.icd9_code NULLS LAST
LIMIT 5
