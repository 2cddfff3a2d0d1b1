"""Structured Streaming jobs over the arriving pour and session logs.

Each job reads its table as a file stream, and handles every micro-batch in
``foreachBatch`` with idempotent commits keyed by the batch id, so a restart
from the checkpoint replays a batch without losing or repeating rows.
"""
