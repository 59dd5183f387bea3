WITH embedded AS (
    SELECT subject_id, admission.* FROM patient_docs, unnest(admissions) AS a(admission)
), embedded_stays AS (
    SELECT subject_id, hadm_id, stay.* FROM embedded, unnest(icustays) AS s(stay)
), pairs(table_name, in_table, in_document) AS (
    SELECT 'patients', to_json(t), to_json(d) FROM patients t JOIN patient_docs d USING (subject_id)
    UNION ALL
    SELECT 'admissions', to_json(t), to_json(d) FROM admissions t JOIN embedded d USING (hadm_id)
    UNION ALL
    SELECT 'icustays', to_json(t), to_json(d)
    FROM icustays t JOIN embedded_stays d USING (icustay_id)
), compared_columns(table_name, id, column_name) AS (
    SELECT 'patients', 'subject_id', column_name FROM (DESCRIBE patients)
    UNION ALL SELECT 'admissions', 'hadm_id', column_name FROM (DESCRIBE admissions)
    UNION ALL SELECT 'icustays', 'icustay_id', column_name FROM (DESCRIBE icustays)
)
SELECT table_name || '.' || column_name AS label, count(in_table) AS compared,
       count(*) FILTER (
           (in_table ->> column_name) IS DISTINCT FROM (in_document ->> column_name)
       ) AS differing,
       differing = 0 AS ok
FROM compared_columns LEFT JOIN pairs USING (table_name)
WHERE column_name NOT IN ('row_id', id)
GROUP BY table_name, column_name
