"""Multi-job pipelines: the nightly run and its date-partitioned archive."""
