-- Touching slow cells, joined into zones.
WITH RECURSIVE slow AS (SELECT cell_x, cell_y FROM {{points}}
                        GROUP BY ALL HAVING count(*) >= 5 AND 3 * count(*) FILTER (speed < 4) >= count(*)),
     linked AS (SELECT cell_x, cell_y, [cell_x, cell_y] AS seed FROM slow
                UNION
                SELECT b.cell_x, b.cell_y, seed
                FROM linked a JOIN slow b ON abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1)
SELECT corner[1] AS zone_x, corner[2] AS zone_y, count(DISTINCT (cell_x, cell_y)) AS cells, count(*) AS points,
       count(DISTINCT trip_id) AS trips, avg(speed) AS mean_speed
FROM {{points}} JOIN (SELECT cell_x, cell_y, min(seed) AS corner FROM linked GROUP BY ALL) USING (cell_x, cell_y)
GROUP BY corner
