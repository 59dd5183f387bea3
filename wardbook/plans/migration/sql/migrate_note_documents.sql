SELECT subject_id, hadm_id, chartdate::VARCHAR AS chartdate,
       replace(strftime(charttime, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS charttime,
       replace(strftime(storetime, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS storetime,
       category, description, cgid, iserror, text
FROM noteevents
