"""Built-in jobs that process a capture folder. Each is a function taking ``(spark, folder)``.

Keyword arguments override a job's defaults. Jobs that write tables store them under ``out``, so
later runs can resume from them. If ``out`` is omitted, they write to a scratch folder.

Most jobs have a DuckDB reference query of the same name alongside them that defines the expected
output. The tests compare each job against its query; see ``tapeworks.plans.statements``.
"""
