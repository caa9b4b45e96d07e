"""Jobs over the accident tables.

Each job comes as a ``DataFrame -> DataFrame`` function and as a
``(spark, tables_dir)`` entry point that reads its input table(s) from
``tables_dir`` first. ``crashlens.jobs`` runs any entry point from the command
line and writes its result to a report table.
"""
