-- The ten ping fields in the JSON object `item` of the enclosing query.
SELECT CASE WHEN json_type(item, 'EVENT_NO_TRIP') LIKE '%INT'
            THEN try_cast(item ->> 'EVENT_NO_TRIP' AS BIGINT) END AS event_no_trip,
       CASE WHEN json_type(item, 'EVENT_NO_STOP') LIKE '%INT'
            THEN try_cast(item ->> 'EVENT_NO_STOP' AS BIGINT) END AS event_no_stop,
       CASE WHEN json_type(item, 'OPD_DATE') = 'VARCHAR' THEN item ->> 'OPD_DATE' END AS opd_date,
       CASE WHEN json_type(item, 'VEHICLE_ID') LIKE '%INT'
            THEN try_cast(item ->> 'VEHICLE_ID' AS BIGINT) END AS vehicle_id,
       CASE WHEN json_type(item, 'METERS') LIKE '%INT'
            THEN try_cast(item ->> 'METERS' AS BIGINT) END AS meters,
       CASE WHEN json_type(item, 'ACT_TIME') LIKE '%INT'
            THEN try_cast(item ->> 'ACT_TIME' AS BIGINT) END AS act_time,
       nullif(try_cast((item -> 'GPS_LONGITUDE')::VARCHAR AS DOUBLE), 'NaN') AS gps_longitude,
       nullif(try_cast((item -> 'GPS_LATITUDE')::VARCHAR AS DOUBLE), 'NaN') AS gps_latitude,
       nullif(try_cast((item -> 'GPS_SATELLITES')::VARCHAR AS DOUBLE), 'NaN') AS gps_satellites,
       nullif(try_cast((item -> 'GPS_HDOP')::VARCHAR AS DOUBLE), 'NaN') AS gps_hdop
