-- Missing values per day and column.
SELECT table_name, load_date, column_name, count(*) AS row_count, count(*) FILTER (missing) AS null_count
FROM (FROM (SELECT 'raw_pings' AS table_name, ingest_date AS load_date,
                   COLUMNS(* EXCLUDE (ingest_date, reject_reason)) IS NULL
            FROM {{ping_validate}})
      UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (table_name, load_date))))
      UNION ALL
      FROM (SELECT 'stop_events' AS table_name, folder_date AS load_date,
                   COLUMNS(['trip_id', 'route_number', 'vehicle_number', 'service_key', 'direction']) IS NULL
            FROM stop_events)
      UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (table_name, load_date)))))
GROUP BY ALL
