SELECT hadm_id, count(*) AS note_count
FROM note_docs
WHERE hadm_id IS NOT NULL
GROUP BY ALL
ORDER BY note_count DESC
