SELECT DISTINCT * EXCLUDE (landed_at) FROM shipments
