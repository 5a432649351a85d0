"""End-to-end jobs, each callable as ``job(spark, data_dir) -> DataFrame``."""
