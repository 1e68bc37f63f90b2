"""Structured Streaming versions of loading, generation, profiling and validation.

Each function takes a streaming DataFrame and returns a ``DataStreamWriter``. The caller sets a
checkpoint location and a trigger, or passes the writer to ``replay.run_available_now``. No
watermarks are used, so late data is never dropped.
"""
