-- The archive of the stop topic.
SELECT message_id, record_no, published_at::DATE AS ingest_date,
       CASE WHEN json_type(item, 'trip_id') = 'VARCHAR' THEN item ->> 'trip_id' END AS trip_id,
       try_cast(wholes[1] AS BIGINT) AS route_number, try_cast(wholes[2] AS BIGINT) AS vehicle_number,
       CASE WHEN json_type(item, 'service_key') = 'VARCHAR' THEN item ->> 'service_key' END AS service_key,
       try_cast(wholes[3] AS INT) AS direction
FROM (SELECT *, [regexp_extract(value::VARCHAR, '^(-?[0-9]+)(\.0+)?$', 1)
                 FOR value IN json_extract(item, ['route_number', 'vehicle_number', 'direction'])] AS wholes
      FROM (SELECT message_id, published_at, generate_subscripts(items, 1)::INT AS record_no, unnest(items) AS item
            FROM {{received_stops}}))
