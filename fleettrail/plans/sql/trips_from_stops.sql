-- The trips of the parsed stop events.
WITH events AS (FROM stop_events)
SELECT * FROM {{page_trips}}
