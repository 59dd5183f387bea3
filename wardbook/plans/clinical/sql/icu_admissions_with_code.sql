SELECT *
FROM admissions
WHERE hadm_id IN (SELECT hadm_id FROM icustays)
  AND hadm_id IN (SELECT hadm_id FROM diagnoses_icd WHERE icd9_code = '401.9')
