-- The speed points in saved query results.
WITH lines AS (
    SELECT file_path, generate_subscripts(lines, 1)::INT AS line_no, len(lines) AS line_count, unnest(lines) AS line
    FROM (SELECT file_path, string_split(if(suffix(body, chr(10)), body[:-2], body), chr(10)) AS lines
          FROM result_dumps)),
parsed AS (
    SELECT *, [trim(field, E' \t\r\f' || chr(11)) FOR field IN string_split(line, '|')] AS fields,
           [try_cast(regexp_extract(field, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE)
            FOR field IN fields] AS numbers
    FROM lines
    WHERE line_no > 1 AND line_no < line_count)
SELECT file_path, line_no, numbers[1] AS longitude, numbers[2] AS latitude, numbers[3] AS speed,
       regexp_full_match(fields[3], '[+-]?[0-9]+') AS whole_speed
FROM parsed
WHERE isfinite(longitude) AND isfinite(latitude) AND isfinite(speed)
