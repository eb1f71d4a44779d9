-- The twenty current readings with the smallest reading_id.
WITH cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
)
SELECT * FROM cur ORDER BY reading_id LIMIT 20
