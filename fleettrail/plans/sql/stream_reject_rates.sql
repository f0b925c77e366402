-- Each vehicle's share of rejected pings over sliding hours.
SELECT vehicle_id, time_bucket(INTERVAL 15 MINUTES, published_at) - to_minutes(back) AS window_start,
       count(*) AS pings, count(reject_reason) AS rejected, rejected / pings AS reject_rate
FROM {{received_pings}}, {{verdict}}, range(0, 60, 15) windows(back)
WHERE vehicle_id IS NOT NULL
GROUP BY 1, 2
