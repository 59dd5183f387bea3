WITH RECURSIVE held AS (
    SELECT DISTINCT hadm_id, icd9_code FROM diagnoses_icd WHERE icd9_code IS NOT NULL
), coded AS (
    SELECT count(DISTINCT hadm_id) AS n, greatest(5, n / 200) AS threshold FROM held
), grown(hadm_id, codes) AS (
    SELECT hadm_id, [icd9_code]
    FROM held
    QUALIFY count(*) OVER (PARTITION BY icd9_code) >= (SELECT threshold FROM coded)
    UNION ALL
    SELECT hadm_id, list_append(codes, icd9_code)
    FROM grown JOIN held USING (hadm_id)
    WHERE icd9_code > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY codes, icd9_code) >= (SELECT threshold FROM coded)
)
SELECT codes, len(codes)::INTEGER AS set_size, count(*) AS admission_count,
       count(*) / (SELECT n FROM coded) AS support
FROM grown
GROUP BY codes
