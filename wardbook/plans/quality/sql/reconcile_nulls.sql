WITH embedded AS (
    SELECT subject_id, admission.* FROM patient_docs, unnest(admissions) AS a(admission)
), embedded_stays AS (
    SELECT subject_id, stay.* FROM embedded, unnest(icustays) AS s(stay)
), embedded_diagnoses AS (
    SELECT subject_id, given.* FROM embedded, unnest(diagnoses_icd) AS d(given)
), elements AS (
    SELECT 'patients.dod' AS label, subject_id AS document, dod IS NULL AS lacks FROM patient_docs
    UNION ALL SELECT 'patients.dod_hosp', subject_id, dod_hosp IS NULL FROM patient_docs
    UNION ALL SELECT 'admissions.deathtime', subject_id, deathtime IS NULL FROM embedded
    UNION ALL SELECT 'icustays.outtime', subject_id, outtime IS NULL FROM embedded_stays
    UNION ALL
    SELECT 'diagnoses_icd.icd9_code', subject_id, long_title IS NULL FROM embedded_diagnoses
    UNION ALL SELECT 'noteevents.chartdate', row_number() OVER (), chartdate IS NULL FROM note_docs
), in_tables AS (
    SELECT 'patients.dod' AS label, count(*) - count(dod) AS table_nulls FROM patients
    UNION ALL SELECT 'patients.dod_hosp', count(*) - count(dod_hosp) FROM patients
    UNION ALL SELECT 'admissions.deathtime', count(*) - count(deathtime) FROM admissions
    UNION ALL SELECT 'icustays.outtime', count(*) - count(outtime) FROM icustays
    UNION ALL SELECT 'diagnoses_icd.icd9_code', count(*) - count(icd9_code) FROM diagnoses_icd
    UNION ALL SELECT 'noteevents.chartdate', count(*) - count(chartdate) FROM noteevents
), complete_documents AS (
    SELECT label FROM elements GROUP BY label, document HAVING NOT bool_or(lacks)
)
SELECT label, table_nulls,
       (SELECT count(*) FROM elements WHERE label = t.label AND lacks) AS element_nulls,
       CASE WHEN label LIKE 'noteevents.%' THEN (SELECT count(*) FROM note_docs)
            ELSE (SELECT count(*) FROM patient_docs) END
       - (SELECT count(*) FROM complete_documents WHERE label = t.label) AS document_nulls,
       table_nulls = (SELECT count(*) FROM elements WHERE label = t.label AND lacks) AS ok
FROM in_tables t
