WITH embedded AS (
    SELECT subject_id, generate_subscripts(admissions, 1) AS place, unnest(admissions) AS admission
    FROM patient_docs
), flat AS (
    SELECT 'patients' AS table_name, subject_id FROM patient_docs
    UNION ALL BY NAME
    SELECT 'admissions' AS table_name, subject_id, place, admission.hadm_id FROM embedded
    UNION ALL BY NAME
    SELECT 'icustays' AS table_name, subject_id, place, admission.hadm_id,
           generate_subscripts(admission.icustays, 1) AS inner_place,
           unnest(admission.icustays, recursive := true)
    FROM embedded
    UNION ALL BY NAME
    SELECT 'diagnoses_icd' AS table_name, subject_id, place, admission.hadm_id,
           generate_subscripts(admission.diagnoses_icd, 1) AS inner_place,
           unnest(admission.diagnoses_icd, recursive := true)
    FROM embedded
)
SELECT table_name,
       row_number() OVER (PARTITION BY table_name
                          ORDER BY subject_id, place, inner_place) AS row_id,
       subject_id, hadm_id, icustay_id, seq_num, icd9_code
FROM flat
