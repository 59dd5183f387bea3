WITH admitted AS (
    SELECT hadm_id FROM admissions SEMI JOIN patients USING (subject_id)
), children AS (
    SELECT 'icustays' AS table_name, subject_id, hadm_id, NULL AS icd9_code FROM icustays
    UNION ALL SELECT 'diagnoses_icd', subject_id, hadm_id, icd9_code FROM diagnoses_icd
    UNION ALL SELECT 'noteevents', subject_id, hadm_id, NULL FROM noteevents
), offered AS (
    SELECT 'patients' AS table_name, true AS loads FROM patients
    UNION ALL SELECT 'd_icd_diagnoses', true FROM d_icd_diagnoses
    UNION ALL SELECT 'admissions', subject_id IN (SELECT subject_id FROM patients) FROM admissions
    UNION ALL
    SELECT table_name,
           subject_id IN (SELECT subject_id FROM patients)
           AND hadm_id IN (SELECT hadm_id FROM admitted)
           AND (icd9_code IS NULL OR icd9_code IN (SELECT icd9_code FROM d_icd_diagnoses))
    FROM children
)
SELECT table_name, count(loads) AS offered_rows,
       count(*) FILTER (loads) AS loaded_rows, count(*) FILTER (NOT loads) AS refused_rows
FROM unnest(['patients', 'd_icd_diagnoses', 'admissions',
             'icustays', 'diagnoses_icd', 'noteevents']) AS listed(table_name)
LEFT JOIN offered USING (table_name)
GROUP BY ALL
