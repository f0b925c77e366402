-- The pings in the readable .json files.
SELECT * EXCLUDE (item)
FROM (SELECT file_path, folder_date, generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item
      FROM ping_files, {{json_objects}}
      WHERE suffix(file_path, '.json')), {{ping_fields}}
