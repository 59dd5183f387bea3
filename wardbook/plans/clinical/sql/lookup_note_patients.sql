SELECT note.subject_id, hadm_id, charttime, category,
       CASE WHEN found.subject_id IS NULL THEN []
            ELSE [{'subject_id': found.subject_id, 'gender': gender, 'dob': dob}] END AS patient
FROM note_docs note LEFT JOIN patient_docs found ON note.subject_id = found.subject_id
