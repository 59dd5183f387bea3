SELECT subject_id, gender, dob,
       coalesce(len(admissions), 0) AS total_admissions,
       coalesce(list_sum([len(a.icustays) FOR a IN admissions]), 0)::BIGINT AS total_icu_stays,
       coalesce(list_sum([len(a.diagnoses_icd) FOR a IN admissions]), 0)::BIGINT AS total_diagnoses
FROM patient_docs
