-- The facts that late pings change.
WITH valid AS (FROM {{valid_pings}} WHERE ingest_date <= service_date + 1)
SELECT service_date, trip_id, tstamp,
       CASE WHEN a.speed IS NULL THEN 'inserted' WHEN b.speed IS NULL THEN 'deleted' ELSE 'updated' END AS change_type,
       a.speed AS old_speed, b.speed AS new_speed
FROM {{facts}} a FULL JOIN {{raw_facts}} b USING (service_date, trip_id, tstamp)
WHERE (a.speed, a.longitude, a.latitude) IS DISTINCT FROM (b.speed, b.longitude, b.latitude)
