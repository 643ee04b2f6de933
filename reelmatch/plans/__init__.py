"""Predefined jobs over a directory of input tables: `job(spark, data_dir) -> DataFrame`.

Jobs that write output take an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. No job modifies `data_dir`.

Some modules have a companion `<module>_sql.py` with equivalent DuckDB reference queries,
written independently of the Spark code; the tests compare their results.
"""
