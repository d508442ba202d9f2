"""spillway: a Spark-native loader for message logs.

Messages carry one JSON row each, plain or gzip-compressed, with routing
attributes naming the destination table. spillway deduplicates them, checks
the route and codec, inflates and decodes payloads, parses and converts the
JSON into nested rows, types each row by its destination table's schema and
appends it to that table, while accounting for every input message: written,
duplicate or rejected with the first reason it failed.

Everything is a DataFrame transformation, so the same operators run on a batch
backfill and inside a Structured Streaming micro-batch.
"""

__version__ = "0.1.0"
