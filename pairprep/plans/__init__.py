"""Whole jobs and reports. Every public function here takes
``(spark, tables_dir)``, reads the named Parquet tables of that folder and
returns a DataFrame."""
