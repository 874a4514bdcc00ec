"""tidemark: a PySpark library for dated retail batches and type-2 customer history.

Raw customer and order drops arrive as CSV lines under ``<entity>/load_date=YYYY-MM-DD/``.
The library types them into silver tables, keeps a type-2 slowly changing customer
dimension (null-safe change detection, scalable surrogate keys, point-in-time lookups),
loads order facts, and reports on the batches.  Every operator is a plain function over
Spark DataFrames, so Catalyst plans, prunes and pushes down the whole flow.

Layout:

* ``functions``  column expressions: strict text casts, hash keys, change predicates.
* ``sources``    CSV raw zone, Parquet layers, versioned tables, catalog staging tables.
* ``operators``  deduplication, SCD2 steps, sequence keys, point-in-time join, profiles.
* ``plans``      end-to-end jobs over a folder of input tables, one function per report or load.
* ``streaming``  Structured Streaming versions of the order and customer loads.
"""

__version__ = "0.1.0"
