-- Rows and late rows per site and hour of load time.
SELECT site_id, date_trunc('hour', loaded_at) AS hour, count(*) AS n_rows,
    count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(measured_at) > 86400000000) AS n_late
FROM specimen_readings GROUP BY 1, 2
