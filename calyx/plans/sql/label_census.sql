-- Delivered rows per label exactly as typed.
SELECT label, count(*) AS n FROM specimen_readings GROUP BY label
