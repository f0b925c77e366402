-- Each route's daily mean speed against the week before.
WITH days AS (SELECT route_id, tstamp::DATE AS reading_date, count(*) AS points, avg(speed) AS mean_speed
              FROM {{route_points}} GROUP BY ALL)
SELECT b.*, weighted_avg(a.mean_speed, a.points) AS trailing_speed,
       (SELECT c.mean_speed FROM days c WHERE c.route_id = b.route_id AND c.reading_date = b.reading_date - 7)
           AS week_before_speed
FROM days b JOIN days a ON a.route_id = b.route_id AND b.reading_date - a.reading_date BETWEEN 0 AND 6
GROUP BY 1, 2, 3, 4
