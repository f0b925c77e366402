-- The stored facts without an infinite or NaN value.
SELECT * FROM stored_breadcrumbs WHERE isfinite(longitude) AND isfinite(latitude) AND isfinite(speed)
