-- The trips that `events`, which the enclosing query defines, describe beyond doubt.
WITH records AS (FROM {{page_records}} QUALIFY count(*) OVER (PARTITION BY folder_date, trip_id) = 1)
SELECT DISTINCT ON (trip_id) * EXCLUDE (page_path) FROM {{decoded_records}} ORDER BY folder_date
