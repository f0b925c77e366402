-- Every raw ping with the first rule that it fails.
SELECT * EXCLUDE (service_date, tstamp) FROM {{checked_pings}}
