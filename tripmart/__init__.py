"""tripmart: trip-record analytics on Spark.

Raw taxi trip feeds and a zone lookup become a star schema (seven dimensions
and a trip fact) that dashboard reports, quality checks and exports read.
"""
