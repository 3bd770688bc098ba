"""Named jobs over the ticket tables, each a function of ``(spark, data_dir)``."""
