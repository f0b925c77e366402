-- The median position of the buses arriving at each stop.
SELECT location_id, count(*) AS sightings,
       quantile_disc(longitude, 0.5) AS longitude, quantile_disc(latitude, 0.5) AS latitude
FROM {{stop_arrival_positions}}
WHERE age_seconds <= 10
GROUP BY ALL
