-- One row per distinct (leg_id, loaded_at): exact repeated deliveries removed.
SELECT DISTINCT * FROM flight_legs
