SELECT hadm_id, subject_id, category, description, text
FROM note_docs
WHERE hadm_id = 104697
