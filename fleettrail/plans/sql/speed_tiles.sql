-- Speeds per web map tile.
SELECT zoom::INT AS zoom, floor((longitude + 180) / 360 * pow(2, zoom))::BIGINT AS tile_x,
       floor((1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2 * pow(2, zoom))::BIGINT AS tile_y,
       count(*) AS points, count(DISTINCT trip_id) AS trips, count(*) FILTER (speed < 4) AS slow_points,
       avg(speed) AS mean_speed
FROM {{points}}, range(10, 17) levels(zoom)
GROUP BY 1, 2, 3
