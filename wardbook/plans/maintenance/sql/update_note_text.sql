SELECT * REPLACE (
    CASE WHEN updated
         THEN 'Patient presents with chest pain. '
              || 'Chest X-ray ordered to evaluate lung fields and rule out pneumonia.'
         ELSE text END AS text
)
FROM (SELECT *, (row_id = 2 AND category = 'Radiology') IS TRUE AS updated FROM noteevents)
