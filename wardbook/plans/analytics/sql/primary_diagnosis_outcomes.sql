WITH main_codes AS (
    SELECT hadm_id, arg_min(icd9_code, row_id) AS icd9_code
    FROM diagnoses_icd
    WHERE seq_num = 1 AND icd9_code IS NOT NULL
    GROUP BY hadm_id
), icu_use AS (
    SELECT hadm_id, count(*) AS stays, sum(los) AS los FROM icustays GROUP BY hadm_id
)
SELECT icd9_code, short_title, count(*) AS admission_count,
       count(*) FILTER (hospital_expire_flag = 1) AS deaths,
       median(epoch_us(dischtime) - epoch_us(admittime)) FILTER (dischtime >= admittime)
           / 86400e6 AS median_days,
       coalesce(sum(stays), 0)::BIGINT AS icu_stays,
       coalesce(sum(los), 0)::DECIMAL(20, 4) AS icu_days
FROM admissions
JOIN main_codes USING (hadm_id)
LEFT JOIN icu_use USING (hadm_id)
LEFT JOIN d_icd_diagnoses USING (icd9_code)
GROUP BY icd9_code, short_title
