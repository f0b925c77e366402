-- The cells with at least a five-hundredth of all readings.
SELECT floor(longitude * 400)::BIGINT AS cell_x, floor(latitude * 500)::BIGINT AS cell_y, count(*) AS readings,
       (sum(count(*)) OVER ())::BIGINT AS total_readings
FROM stored_breadcrumbs
WHERE isfinite(longitude) AND isfinite(latitude)
GROUP BY 1, 2
QUALIFY readings >= 0.002 * total_readings
