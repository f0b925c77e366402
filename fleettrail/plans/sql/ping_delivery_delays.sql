-- How long each service date's pings took to reach the broker.
SELECT service_date, count(*) AS messages, count(*) FILTER (delay > 60) AS over_a_minute,
       count(*) FILTER (delay > 3600) AS over_an_hour, count(*) FILTER (delay > 86400) AS over_a_day,
       max(delay) AS max_delay_seconds
FROM (SELECT service_date, date_sub('second', tstamp, published_at) AS delay FROM {{valid_messages}})
GROUP BY ALL
