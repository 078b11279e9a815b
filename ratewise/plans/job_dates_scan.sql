-- Typed job dates: state uppercased, strict ISO day.
SELECT entry_id, upper(state) AS state, rate_center, job_date,
       CASE WHEN regexp_full_match(job_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(job_date AS DATE) END AS job_day
FROM job_dates
