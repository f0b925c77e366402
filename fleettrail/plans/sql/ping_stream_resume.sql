-- The facts per trip after each of three runs of the ping subscriber.
WITH received AS {{valid_messages}}
SELECT 1 AS run_no, *
FROM (WITH valid AS (FROM received WHERE published_at < '2024-02-26 16:20:00') FROM {{fact_totals}})
UNION ALL
SELECT 2, * FROM (WITH valid AS (FROM received WHERE published_at < '2024-03-04 08:00:00') FROM {{fact_totals}})
UNION ALL
SELECT 3, * FROM (WITH valid AS (FROM received) FROM {{fact_totals}})
