-- The facts of the raw pings.
WITH valid AS {{valid_pings}}
SELECT * FROM {{facts}}
