"""End-to-end jobs. Each takes ``(spark, base_dir)``, reads the tables stored
under ``base_dir`` and returns the job's result DataFrame."""
