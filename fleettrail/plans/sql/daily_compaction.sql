-- What each day's archive holds.
SELECT folder_date, 'breadcrumbs_' || folder_date AS archive_name, json_files, other_files, unreadable_files,
       coalesce(records, 0) AS record_count, coalesce(trips, 0) AS trip_count
FROM (SELECT folder_date, count(*) FILTER (suffix(file_path, '.json')) AS json_files,
             count(*) - json_files AS other_files,
             count(*) FILTER (suffix(file_path, '.json') AND items IS NULL) AS unreadable_files
      FROM ping_files, {{json_objects}} GROUP BY 1)
LEFT JOIN (SELECT folder_date, count(*) AS records, count(DISTINCT event_no_trip) AS trips
           FROM {{ping_file_scan}} GROUP BY 1) USING (folder_date)
