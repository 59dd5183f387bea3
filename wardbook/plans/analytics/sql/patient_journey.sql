WITH happened(subject_id, hadm_id, source_row_id, rank, event_type, event_time) AS (
    SELECT subject_id, hadm_id, row_id, 1, 'admit', admittime FROM admissions
    UNION ALL SELECT subject_id, hadm_id, row_id, 2, 'icu_in', intime FROM icustays
    UNION ALL
    SELECT subject_id, hadm_id, row_id, 3, 'note', coalesce(charttime, chartdate) FROM noteevents
    UNION ALL SELECT subject_id, hadm_id, row_id, 4, 'icu_out', outtime FROM icustays
    UNION ALL SELECT subject_id, hadm_id, row_id, 5, 'discharge', dischtime FROM admissions
)
SELECT subject_id, row_number() OVER journey AS step, event_type, event_time, hadm_id,
       source_row_id, lag(event_time) OVER journey AS previous_time
FROM happened
WHERE event_time IS NOT NULL
WINDOW journey AS (PARTITION BY subject_id ORDER BY event_time, rank, source_row_id)
