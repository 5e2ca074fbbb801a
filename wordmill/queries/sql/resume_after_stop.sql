-- Stopping and resuming leaves no trace in the result.
SELECT * FROM {{named_entities_job}}
