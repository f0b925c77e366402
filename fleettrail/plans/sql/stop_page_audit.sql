-- Whether each page can be parsed safely.
SELECT file_path, folder_date, heading_count, table_count,
       CASE WHEN table_count = 0 THEN 'no_table'
            WHEN tags <> repeat(['<', '</'], table_count) THEN 'broken_table'
            WHEN table_count > heading_count THEN 'missing_heading' ELSE 'ok' END AS status
FROM (SELECT *, len(regexp_extract_all(coalesce(html, ''), '(?i)<h2(\s[^>]*)?>'))::INT AS heading_count,
             len(regexp_extract_all(coalesce(html, ''), '(?i)<table(\s[^>]*)?>'))::INT AS table_count,
             regexp_extract_all(html, '(?i)(</?)table(\s[^>]*)?>', 1) AS tags
      FROM stop_pages)
