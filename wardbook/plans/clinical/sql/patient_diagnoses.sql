SELECT subject_id, icd9_code, short_title, long_title
FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd9_code)
WHERE subject_id = 10006
