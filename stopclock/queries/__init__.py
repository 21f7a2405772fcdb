"""Predefined queries over a directory of input tables, each taking ``(spark, data_dir)``.

Queries that write tables also accept a ``warehouse``, which defaults to a new one in the cluster's
shared directory. The ``sql`` directory contains equivalent queries in plain SQL.
"""
