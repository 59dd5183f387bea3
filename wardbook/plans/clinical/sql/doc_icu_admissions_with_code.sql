WITH embedded AS (
    SELECT subject_id, generate_subscripts(admissions, 1) AS place, unnest(admissions) AS admission
    FROM patient_docs
), searched AS (
    SELECT *, [given FOR given IN admission.diagnoses_icd IF given.icd9_code = '401.9'] AS found
    FROM embedded
)
SELECT admission.* REPLACE (admission.icustays[1] AS icustays, found[1] AS diagnoses_icd)
FROM searched
WHERE len(admission.icustays) > 0 AND len(found) > 0
QUALIFY row_number() OVER (PARTITION BY admission.hadm_id ORDER BY subject_id, place) = 1
