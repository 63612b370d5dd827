"""Ready-made queries f(spark, data_dir) -> DataFrame and the report jobs."""
