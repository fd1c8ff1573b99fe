"""cyclewatch: order reports and fleet health analytics on Spark.

Operators take and return DataFrames (``cyclewatch.operators``); plans run
them over a folder of tables (``cyclewatch.plans``); streaming jobs keep the
same results current as data arrives (``cyclewatch.streaming``).
"""
