-- Rows, late rows (over 24 hours) and the largest delay in hours per month of measurement.
SELECT CAST(date_trunc('month', measured_at) AS DATE) AS month, count(*) AS n_rows,
    count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(measured_at) > 86400000000) AS n_late,
    max(epoch_us(loaded_at) - epoch_us(measured_at)) / 3600000000.0 AS max_delay_hours
FROM specimen_readings GROUP BY 1
