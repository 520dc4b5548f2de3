"""Structured Streaming jobs: incremental sales totals and review enrichment.

Both read their source with ``readStream`` and apply each micro-batch with
``foreachBatch``. Results are written per batch id, so a batch replayed after
a stop (Spark re-runs the last uncommitted batch from its checkpoint)
overwrites its own output instead of adding to it.
"""
