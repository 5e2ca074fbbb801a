"""Pre- and post-run data quality checks for source data, annotator output and inter-annotator agreement."""
