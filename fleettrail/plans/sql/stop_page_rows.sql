-- One typed row per stop event of the sound pages.
WITH tables AS (
    SELECT file_path, folder_date, regexp_extract(html, '(?is)<h1(?:\s[^>]*)?>(.*?)</h1', 1) AS title,
           regexp_extract_all(html, '(?is)<h2(?:\s[^>]*)?>(.*?)</h2', 1) AS headings,
           generate_subscripts(found, 1)::INT AS table_no,
           regexp_extract_all(unnest(found), '(?is)<tr(?:\s[^>]*)?>(.*?)</tr', 1) AS lines
    FROM (SELECT *, regexp_extract_all(html, '(?is)<table(?:\s[^>]*)?>(.*?)</table', 1) AS found FROM stop_pages)
    WHERE file_path IN (SELECT file_path FROM {{stop_page_audit}} WHERE status = 'ok')),
marked_up AS (
    SELECT file_path, folder_date, table_no, generate_subscripts(lines[2:], 1)::INT AS row_no,
           [[title, headings[table_no]],
            regexp_extract_all(lines[1], '(?is)<t[dh](?:\s[^>]*)?>(.*?)</t[dh]', 1),
            regexp_extract_all(unnest(lines[2:]), '(?is)<t[dh](?:\s[^>]*)?>(.*?)</t[dh]', 1)] AS parts
    FROM tables),
plain AS (
    SELECT *, [[nullif(trim(regexp_replace(part, '<[^>]*>', '', 'g').replace('&lt;', '<').replace('&gt;', '>')
                            .replace('&quot;', '"').replace('&amp;', '&'), E' \t\n\r\f' || chr(11)), '')
                FOR part IN line] FOR line IN parts] AS texts,
           texts[2] AS headers, texts[3] AS cells
    FROM marked_up),
picked AS (
    SELECT *, [list_position(headers, name) FOR name IN
               ['vehicle_number', 'route_number', 'direction', 'service_key', 'arrive_time', 'location_id']] AS places,
           [try_cast(regexp_extract(cells[place], '^[+-]?[0-9]+$') AS BIGINT) FOR place IN places] AS numbers
    FROM plain)
SELECT file_path, table_no, row_no, folder_date,
       try_cast(regexp_extract(texts[1][1], 'stop data for ([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS page_date,
       regexp_replace(texts[1][2], '^Stop events for PDX_TRIP ', '') AS trip_id,
       numbers[1] AS vehicle_number, numbers[2] AS route_number, try_cast(numbers[3] AS INT) AS direction,
       cells[places[4]] AS service_key, numbers[5] AS arrive_time, numbers[6] AS location_id,
       [headers[n] || '=' || cells[n] FOR n IN range(1, len(headers) + 1)
        IF NOT list_contains(places, n) AND headers[n] || cells[n] IS NOT NULL] AS extra_cells
FROM picked
