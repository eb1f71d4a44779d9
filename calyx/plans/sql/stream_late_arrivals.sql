-- Distinct records loaded more than 24 hours after measurement.
SELECT DISTINCT reading_id, revision, site_id, measured_at, loaded_at,
    (epoch_us(loaded_at) - epoch_us(measured_at)) / 3600000000.0 AS delay_hours
FROM specimen_readings WHERE epoch_us(loaded_at) - epoch_us(measured_at) > 86400000000
