-- The trip table after loading the HTML pages.
SELECT *, false AS is_new FROM stored_trips
UNION ALL
SELECT *, true FROM {{trips_from_html}} ANTI JOIN stored_trips USING (trip_id)
