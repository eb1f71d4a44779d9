-- The highest revision of every reading, all columns unchanged.
WITH cur AS (
    SELECT * FROM specimen_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1
)
SELECT * FROM cur
