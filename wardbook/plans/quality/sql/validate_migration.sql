WITH embedded AS (
    SELECT subject_id, admission.* FROM patient_docs, unnest(admissions) AS a(admission)
), embedded_stays AS (
    SELECT subject_id, stay.* FROM embedded, unnest(icustays) AS s(stay)
), embedded_diagnoses AS (
    SELECT subject_id, given.* FROM embedded, unnest(diagnoses_icd) AS d(given)
), table_children AS (
    SELECT subject_id, 'patient' AS kind FROM patients
    UNION ALL SELECT subject_id, 'admission' FROM admissions
    UNION ALL SELECT a.subject_id, 'stay' FROM admissions a JOIN icustays USING (hadm_id)
    UNION ALL SELECT a.subject_id, 'diagnosis' FROM admissions a JOIN diagnoses_icd USING (hadm_id)
), document_children AS (
    SELECT subject_id, 'patient' AS kind FROM patient_docs
    UNION ALL SELECT subject_id, 'admission' FROM embedded
    UNION ALL SELECT subject_id, 'stay' FROM embedded_stays
    UNION ALL SELECT subject_id, 'diagnosis' FROM embedded_diagnoses
), unmatched AS (
    (FROM table_children EXCEPT ALL FROM document_children)
    UNION ALL (FROM document_children EXCEPT ALL FROM table_children)
), figures(section, expected, found) AS (VALUES
    ('counts', (SELECT count(*) FROM patients), (SELECT count(*) FROM patient_docs)),
    ('counts', (SELECT count(*) FROM admissions), (SELECT count(*) FROM embedded)),
    ('counts', (SELECT count(*) FROM icustays), (SELECT count(*) FROM embedded_stays)),
    ('counts', (SELECT count(*) FROM diagnoses_icd), (SELECT count(*) FROM embedded_diagnoses)),
    ('counts', (SELECT count(*) FROM noteevents), (SELECT count(*) FROM note_docs)),
    ('fields', 0, (SELECT count(*) FROM patient_docs WHERE admissions IS NULL)),
    ('fields', 0, (SELECT count(*) FROM embedded WHERE icustays IS NULL)),
    ('fields', 0, (SELECT count(*) FROM embedded WHERE diagnoses_icd IS NULL)),
    ('nesting', 0, (SELECT count(*) FROM patients SEMI JOIN unmatched USING (subject_id))),
    ('nulls', (SELECT count(*) FROM patients WHERE dod IS NULL),
              (SELECT count(*) FROM patient_docs WHERE dod IS NULL)),
    ('nulls', (SELECT count(*) FROM patients WHERE dod_hosp IS NULL),
              (SELECT count(*) FROM patient_docs WHERE dod_hosp IS NULL)),
    ('nulls', (SELECT count(*) FROM admissions WHERE deathtime IS NULL),
              (SELECT count(*) FROM embedded WHERE deathtime IS NULL)),
    ('nulls', (SELECT count(*) FROM icustays WHERE outtime IS NULL),
              (SELECT count(*) FROM embedded_stays WHERE outtime IS NULL)),
    ('nulls', (SELECT count(*) FROM diagnoses_icd WHERE icd9_code IS NULL),
              (SELECT count(*) FROM embedded_diagnoses WHERE long_title IS NULL)),
    ('nulls', (SELECT count(*) FROM noteevents WHERE chartdate IS NULL),
              (SELECT count(*) FROM note_docs WHERE chartdate IS NULL)),
    ('integrity', 0, (SELECT count(*) FROM admissions ANTI JOIN patients USING (subject_id))),
    ('integrity', 0, (SELECT count(*) FROM noteevents ANTI JOIN patients USING (subject_id))),
    ('integrity', 0, (SELECT count(*) FROM icustays ANTI JOIN admissions USING (hadm_id))),
    ('integrity', 0, (SELECT count(*) FROM diagnoses_icd ANTI JOIN admissions USING (hadm_id))),
    ('integrity', 0, (SELECT count(*) FROM noteevents ANTI JOIN admissions USING (hadm_id)))
)
SELECT section,
       CASE WHEN section IN ('fields', 'nesting') THEN sum(found)::BIGINT
            ELSE count(*) FILTER (expected <> found) END AS failures,
       bool_and(expected = found) AS passed
FROM figures
GROUP BY section
