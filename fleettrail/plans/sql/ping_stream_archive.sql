-- The archive of the ping topic.
SELECT message_id, published_at::DATE AS ingest_date, * EXCLUDE (message_id, published_at) FROM {{received_pings}}
