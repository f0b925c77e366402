-- The stored speed points at the downtown crossing.
SELECT longitude, latitude, speed, tstamp, trip_id
FROM {{finite_rows}}
WHERE longitude BETWEEN -122.655 AND -122.645 AND latitude BETWEEN 45.506 AND 45.514
