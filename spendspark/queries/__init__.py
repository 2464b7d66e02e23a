"""Predefined queries and jobs over a folder of input tables (see ``sources.tables.InputTables``).

Each takes a SparkSession and the input folder and returns a DataFrame. They show how the operators and
jobs fit together, using the settings in ``queries.common``. The input folder is never modified: jobs run
against a new store in the shared scratch folder, seeded from the input tables.

Each ``<name>_sql`` module contains DuckDB reference SQL for the queries in ``<name>``, used to
validate their results independently.
"""
