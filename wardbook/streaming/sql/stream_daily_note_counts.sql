SELECT chartdate, category, count(*) AS note_count,
       count(*) FILTER (iserror = 1) AS error_count,
       count(*) FILTER (storetime > charttime + INTERVAL 48 HOUR) AS late_count
FROM noteevents
WHERE chartdate IS NOT NULL
GROUP BY ALL
