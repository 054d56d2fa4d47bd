"""Named jobs: each reads a folder of input tables and returns one result DataFrame.

Every job function has the signature ``job(spark, tables_dir) -> DataFrame``.
"""
