SELECT hadm_id, count(*) AS note_count
FROM noteevents
GROUP BY ALL
ORDER BY note_count DESC
