"""End-to-end jobs.

Functions named after a job take ``(spark, tables_dir)``: a session and a folder holding the
Parquet tables ``observations``, ``station_lines``, ``country_lines`` and ``saved_models``.
They return the result as a DataFrame; jobs that write files put them in a new folder under
the session's ``spark.checkpoint.dir`` and return what they wrote, read back from there.
The ``*_job`` functions underneath take DataFrames, explicit output paths and a save mode,
for use in other pipelines. Each module has a ``*_sql.py`` companion with DuckDB SQL that
states what its jobs return.
"""
