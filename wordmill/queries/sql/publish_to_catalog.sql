SELECT unnest(['parquet', 'orc', 'json']) AS table_format, * FROM {{named_entities_job}}
