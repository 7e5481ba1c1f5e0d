"""Streaming jobs that incrementally update tables as files arrive.

Each job takes a ``source`` to watch and a ``target`` for its tables and checkpoint, and resumes from
the checkpoint when rerun with the same target. By default, a job processes the available files, at
most ``files_per_batch`` per micro-batch, and returns its table. With ``poll_seconds`` it runs until
stopped. No watermarks are used, so late rows are never dropped. Jobs track earlier rows in keyed
state, so the cost of a micro-batch scales with its own size rather than with the stored data.
"""
