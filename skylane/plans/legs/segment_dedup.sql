-- One row per distinct segment_id: repeated deliveries removed.
SELECT DISTINCT * FROM segment_traffic
