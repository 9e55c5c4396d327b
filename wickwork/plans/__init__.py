"""Predefined queries: functions of `(spark, data_dir)` that apply operators to the stored tables.

Queries that can be expressed in SQL have a `.sql` file of the same name in their package.
"""
