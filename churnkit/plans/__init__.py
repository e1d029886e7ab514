"""Jobs over a folder of shop tables: each reads its inputs, runs the operators and
stores its outputs.  Every job is a function of ``(spark, data_dir)``."""
