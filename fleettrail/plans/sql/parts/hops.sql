-- The rides from each call to the next.
WITH calls AS {{stop_arrival_times}}
SELECT service_date, trip_id, a.seq, a.location_id AS from_stop, b.location_id AS to_stop, a.arrival AS left_at,
       b.arrival AS reached_at, date_sub('second', a.arrival, b.arrival) AS seconds
FROM calls a JOIN calls b USING (service_date, trip_id)
WHERE b.seq = a.seq + 1 AND a.location_id <> b.location_id AND a.arrival <> b.arrival
