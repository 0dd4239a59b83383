"""Structured Streaming versions of the incremental jobs.

Each job reads files as they arrive, keeps its progress (and any state) in a
checkpoint folder, writes every micro-batch into its own ``batch_id=N``
folder so a retried batch replaces itself, and can run with
``availableNow`` to process everything present and stop.  Readers return
the current result as an ordinary DataFrame.
"""
