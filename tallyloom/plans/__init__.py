"""Prebuilt analytics jobs, with one package per business domain.

A job is a function that takes a SparkSession and the raw data directory and returns its main result. Most jobs also
accept an ``output`` directory, where they write their tables and secondary reports and reuse cleaned tables and models
from earlier jobs. Without it, they start from the raw tables and write to a new directory in shared cluster storage.
"""
