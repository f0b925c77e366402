-- The trips of the saved HTML pages.
WITH events AS (SELECT *, file_path AS page_path FROM {{stop_page_rows}})
SELECT * EXCLUDE (folder_date) FROM {{page_trips}}
