-- Per load day: rows, distinct records, repeats and rows of later revisions.
SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS n_rows,
    count(DISTINCT (reading_id, revision)) AS n_records,
    count(*) - count(DISTINCT (reading_id, revision)) AS n_repeats,
    count(*) FILTER (WHERE revision > 1) AS n_revisions
FROM specimen_readings GROUP BY 1
