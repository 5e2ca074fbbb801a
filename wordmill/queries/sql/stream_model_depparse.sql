-- The stream ends with the rows of the batch job.
SELECT * FROM {{flat_depparse_job}}
