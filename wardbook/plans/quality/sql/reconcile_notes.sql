WITH notes AS (
    SELECT * EXCLUDE (row_id) FROM noteevents
), tagged AS (
    SELECT subject_id, hadm_id, 'table' AS kind FROM notes
    UNION ALL SELECT subject_id, hadm_id, 'document' FROM note_docs
    UNION ALL SELECT subject_id, hadm_id, 'lost' FROM (FROM notes EXCEPT ALL FROM note_docs)
    UNION ALL SELECT subject_id, hadm_id, 'extra' FROM (FROM note_docs EXCEPT ALL FROM notes)
)
SELECT subject_id, hadm_id,
       count(*) FILTER (kind = 'table') AS table_rows,
       count(*) FILTER (kind = 'document') AS document_rows,
       count(*) FILTER (kind = 'lost') AS only_tables,
       count(*) FILTER (kind = 'extra') AS only_documents
FROM tagged
GROUP BY ALL
HAVING only_tables + only_documents > 0
