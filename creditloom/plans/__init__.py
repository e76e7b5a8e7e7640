"""Batch jobs. Each takes a SparkSession and an input location, and returns a DataFrame.

Jobs that can be expressed in plain SQL have a reference query in ``sql/<job>.sql``; see :mod:`creditloom.specifications`.
"""
