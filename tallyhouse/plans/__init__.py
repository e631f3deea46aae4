"""Jobs and reports, organized by domain.

In each package, the core modules operate on DataFrames and stored tables. ``queries`` runs them on
a dataset directory through functions that take ``(spark, data_dir)``, and ``sql`` provides
independent DuckDB SQL reference implementations for the tests.
"""
