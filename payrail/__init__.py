"""payrail: HR-to-payroll feeds, data-quality checks and reports as Spark DataFrame jobs.

Subpackages:

- ``sources``   table catalog (Parquet folders, frames, JDBC), outbox publishing with
                quarantine, period log and discard markers, file streams of tables
- ``functions`` column expressions: dates and sentinels, documents, messages, JSON audit images
- ``operators`` domain-neutral operators: latest row per key, backward lookups,
                supersession, group flags, ordered text, per-key numbering, table updates,
                signed ledgers
- ``plans``     the seven feeds, their pre-checks and runs, reports and the period log
- ``streaming`` incremental runs with Structured Streaming
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
