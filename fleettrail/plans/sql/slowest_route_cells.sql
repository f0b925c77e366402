-- The five cells of each route where buses most often crawl.
SELECT route_id,
       (row_number() OVER (PARTITION BY route_id ORDER BY slow_share DESC, points DESC, cell_x, cell_y))::INT AS place,
       * EXCLUDE (route_id)
FROM (SELECT route_id, cell_x, cell_y, count(*) AS points, count(*) FILTER (speed < 4) AS slow_points,
             count(DISTINCT trip_id) AS trips, slow_points / points AS slow_share
      FROM {{route_points}} GROUP BY 1, 2, 3 HAVING points >= 10)
QUALIFY place <= 5
