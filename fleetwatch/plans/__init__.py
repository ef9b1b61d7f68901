"""Table-level jobs: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the source tables in ``tables_dir`` with their declared
schemas, runs the operators, writes what it must (exports, quarantines,
models, run folders) under the shared work folder of those tables, and
returns its result. Where the result can be stated exactly, the module holds
the same result as DuckDB SQL in a ``*_SQL`` constant beside the job.
"""
