WITH embedded AS (
    SELECT subject_id, admission.* FROM patient_docs, unnest(admissions) AS a(admission)
), embedded_stays AS (
    SELECT subject_id, stay.* FROM embedded, unnest(icustays) AS s(stay)
), embedded_diagnoses AS (
    SELECT subject_id, given.* FROM embedded, unnest(diagnoses_icd) AS d(given)
), in_tables AS (
    SELECT subject_id,
           (SELECT count(*) FROM admissions WHERE subject_id = p.subject_id) AS table_admissions,
           (SELECT count(*) FROM admissions a JOIN icustays USING (hadm_id)
            WHERE a.subject_id = p.subject_id) AS table_icustays,
           (SELECT count(*) FROM admissions a JOIN diagnoses_icd USING (hadm_id)
            WHERE a.subject_id = p.subject_id) AS table_diagnoses
    FROM patients p
), in_documents AS (
    SELECT subject_id,
           (SELECT count(*) FROM embedded WHERE subject_id = p.subject_id) AS document_admissions,
           (SELECT count(*) FROM embedded_stays
            WHERE subject_id = p.subject_id) AS document_icustays,
           (SELECT count(*) FROM embedded_diagnoses
            WHERE subject_id = p.subject_id) AS document_diagnoses
    FROM patient_docs p
)
SELECT *, (table_admissions = document_admissions
           AND table_icustays = document_icustays
           AND table_diagnoses = document_diagnoses) IS TRUE AS ok
FROM in_tables FULL JOIN in_documents USING (subject_id)
