"""Structured Streaming versions of the ingest jobs.

Both read the Bronze layer as a file stream, so each newly landed delivery
arrives as new files. Progress lives in a checkpoint folder: after a stop,
a restart continues from there without losing or repeating rows.

The file stream applies one schema to every file. Deliveries whose
physical column types drift (an integer column later delivered as double)
cannot be read together this way; backfill such months with
``tripyard.plans.stages.backfill``, which reads each month with its own
schema and conforms it.
"""
