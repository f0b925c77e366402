"""Models trained on warehouse data: forecasts, route recognition, street type clustering and route shapes."""
