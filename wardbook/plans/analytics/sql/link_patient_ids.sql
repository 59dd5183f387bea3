WITH RECURSIVE children AS (
    SELECT hadm_id, subject_id FROM icustays
    UNION SELECT hadm_id, subject_id FROM diagnoses_icd
    UNION SELECT hadm_id, subject_id FROM noteevents
), misfiled(one, other) AS (
    SELECT children.subject_id, admissions.subject_id
    FROM children JOIN admissions USING (hadm_id)
    WHERE children.subject_id <> admissions.subject_id
), links AS (
    SELECT one, other FROM misfiled UNION SELECT other, one FROM misfiled
), reached(subject_id, other) AS (
    SELECT one, one FROM links
    UNION
    SELECT subject_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT subject_id, min(other) AS group_id, count(*) AS group_size
FROM reached
GROUP BY subject_id
