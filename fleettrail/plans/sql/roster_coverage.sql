-- Which vehicles reported on each day.
WITH expected AS (SELECT vehicle_id, ingest_date, true AS listed
                  FROM (SELECT DISTINCT vehicle_id FROM vehicle_roster), (SELECT DISTINCT ingest_date FROM raw_pings)),
     heard AS (SELECT vehicle_id, ingest_date, count(*) AS total, count(*) FILTER (reject_reason IS NULL) AS kept
               FROM {{checked_pings}} GROUP BY ALL)
SELECT vehicle_id, ingest_date, coalesce(total, 0) AS pings, coalesce(kept, 0) AS valid_pings,
       CASE WHEN listed IS NULL THEN 'unlisted' WHEN pings = 0 THEN 'silent'
            WHEN valid_pings = 0 THEN 'all_rejected' ELSE 'reporting' END AS status
FROM expected FULL JOIN heard USING (vehicle_id, ingest_date)
WHERE vehicle_id IS NOT NULL
