"""Named queries, each taking a SparkSession and the directory containing the input tables.

Queries that write data use a new scratch folder and read the result back from it; the underlying
jobs accept explicit output paths. Each ``*_sql`` module holds the reference DuckDB SQL that the
corresponding query module is tested against.
"""
