-- The stops within twenty minutes' riding of the busiest stop.
WITH RECURSIVE link AS (SELECT from_stop, to_stop, quantile_disc(seconds, 0.5) AS seconds FROM {{hops}} GROUP BY ALL),
     origin AS (SELECT location_id FROM {{stop_arrival_times}} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
     ride AS (SELECT location_id, location_id AS origin_id, 0::BIGINT AS travel_seconds, 0 AS links FROM origin
              UNION ALL
              SELECT to_stop, origin_id, min(travel_seconds + seconds), links + 1
              FROM ride JOIN link ON from_stop = location_id
              WHERE travel_seconds + seconds <= 1200 GROUP BY ALL)
SELECT DISTINCT ON (location_id) * FROM ride ORDER BY travel_seconds, links
