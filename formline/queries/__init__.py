"""Job entry points. Each query takes `(spark, data_dir)` and returns its result as a DataFrame.

`data_dir` is a dataset directory containing the tables in `formline.schema.TABLE_TYPES`. For file-based jobs,
the archived tables are first unpacked into files. Queries write to scratch space under
`spark.checkpoint.dir`; to keep the output, call the job in `plans`, `models` or `streaming` with a path.
"""
