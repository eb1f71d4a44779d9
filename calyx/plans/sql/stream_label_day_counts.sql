-- Delivered rows per measurement day and typed label.
SELECT CAST(measured_at AS DATE) AS day, label, count(*) AS n FROM specimen_readings GROUP BY 1, 2
