-- The trip table after the stop subscriber has run.
SELECT *, false AS is_new FROM stored_trips
UNION ALL
SELECT *, true FROM {{trips_from_stop_topic}} ANTI JOIN stored_trips USING (trip_id)
