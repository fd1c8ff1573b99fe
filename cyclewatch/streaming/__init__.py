"""Structured Streaming versions of the batch jobs.

Every job reads a stream of one input table and writes through
``foreachBatch`` into tables whose writes are tied to the micro-batch id:
a batch that is replayed after a crash rewrites exactly what it wrote
before, so the final tables do not depend on where a run stopped. Progress
and any Spark-managed state live in the query's checkpoint folder.
"""
