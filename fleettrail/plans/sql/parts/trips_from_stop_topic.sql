-- The trips that the stop topic offers.
WITH sent AS (FROM {{stop_stream_archive}} JOIN (SELECT message_id, published_at FROM stop_messages) USING (message_id))
SELECT * FROM {{message_trips}}
