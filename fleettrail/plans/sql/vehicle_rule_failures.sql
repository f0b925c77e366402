-- Every rule's failures per vehicle.
SELECT vehicle_id, rule_name, count(*) FILTER (failed) AS failures, count(*) AS pings, failures / pings AS failure_rate,
       min(ingest_date) FILTER (failed) AS first_seen, max(ingest_date) FILTER (failed) AS last_seen
FROM (SELECT vehicle_id, ingest_date, reject_reason = 'required' AS required,
             NOT EXISTS (FROM vehicle_roster r WHERE r.vehicle_id = p.vehicle_id) AS roster, meters < 0 AS odometer,
             gps_longitude NOT BETWEEN -124 AND -122 AS longitude, gps_latitude NOT BETWEEN 45 AND 46 AS latitude,
             gps_hdop > 20 AND gps_satellites < 2 AS gps_quality, event_no_trip = 0 AS trip_number,
             event_no_stop = 0 AS stop_number, opd_date IS NOT NULL AND service_date IS NULL AS date,
             act_time NOT BETWEEN 0 AND 172799 AS time_range
      FROM {{checked_pings}} p
      WHERE vehicle_id IS NOT NULL)
UNPIVOT INCLUDE NULLS (failed FOR rule_name IN (COLUMNS(* EXCLUDE (vehicle_id, ingest_date))))
GROUP BY 1, 2
HAVING failures > 0
