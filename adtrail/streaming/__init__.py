"""Structured Streaming forms of the jobs.

Streaming jobs reuse the batch transforms inside ``foreachBatch`` or as
stateful streaming operators.  Every sink writes one folder per batch id, so
a batch replayed after a failure overwrites its own output and nothing else.
"""
