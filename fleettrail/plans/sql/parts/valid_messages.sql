-- The ping messages that pass all rules.
SELECT * FROM {{received_pings}}, {{verdict}} WHERE reject_reason IS NULL
