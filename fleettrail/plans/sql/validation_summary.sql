-- Kept and removed pings per archive day and rule.
SELECT ingest_date, coalesce(reject_reason, 'valid') AS outcome, count(*) AS pings,
       count(DISTINCT vehicle_id) AS vehicles, count(*) / sum(count(*)) OVER (PARTITION BY ingest_date) AS day_share
FROM {{checked_pings}}
GROUP BY 1, 2
