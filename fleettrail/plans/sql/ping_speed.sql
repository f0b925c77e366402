-- Every valid raw ping with its order and speed.
WITH valid AS {{valid_pings}}
SELECT * FROM {{speeds}}
