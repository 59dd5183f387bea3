WITH embedded AS (
    SELECT subject_id, admission.* FROM patient_docs, unnest(admissions) AS a(admission)
), embedded_stays AS (
    SELECT subject_id, stay.* FROM embedded, unnest(icustays) AS s(stay)
), embedded_diagnoses AS (
    SELECT subject_id, given.* FROM embedded, unnest(diagnoses_icd) AS d(given)
)
SELECT *, table_rows = document_rows AS ok
FROM (VALUES
    ('patients', (SELECT count(*) FROM patients), (SELECT count(*) FROM patient_docs)),
    ('admissions', (SELECT count(*) FROM admissions), (SELECT count(*) FROM embedded)),
    ('icustays', (SELECT count(*) FROM icustays), (SELECT count(*) FROM embedded_stays)),
    ('diagnoses_icd', (SELECT count(*) FROM diagnoses_icd),
                      (SELECT count(*) FROM embedded_diagnoses)),
    ('noteevents', (SELECT count(*) FROM noteevents), (SELECT count(*) FROM note_docs))
) AS counts(entity, table_rows, document_rows)
