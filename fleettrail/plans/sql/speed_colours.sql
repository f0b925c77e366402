-- Every speed point with its colour.
WITH ramp(low, high, a, b) AS (
    VALUES (0, 4, [244, 32, 4], [244, 32, 4]), (4, 7, [244, 32, 4], [209, 83, 4]),
           (7, 10, [209, 83, 4], [245, 183, 121]), (10, 15, [245, 183, 121], [249, 249, 71]),
           (15, 20, [249, 249, 71], [4, 244, 32]), (20, 21, [4, 244, 32], [4, 244, 32]))
SELECT tstamp, latitude, longitude, speed, trip_id, low AS band,
       a[1] + (b[1] - a[1]) * (clamped - low) / (high - low) AS red,
       a[2] + (b[2] - a[2]) * (clamped - low) / (high - low) AS green,
       a[3] + (b[3] - a[3]) * (clamped - low) / (high - low) AS blue
FROM (SELECT *, least(greatest(speed, 0), 20) AS clamped FROM stored_breadcrumbs WHERE NOT isnan(speed))
JOIN ramp ON clamped >= low AND clamped < high
