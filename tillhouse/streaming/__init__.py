"""Structured Streaming versions of the warehouse's jobs.

Each stream is a function that returns a ``DataStreamWriter``; start it with any trigger, or run it
with :func:`~tillhouse.streaming.sinks.process_available_data`. Line items can arrive weeks late, so
no stream uses a watermark. Results don't depend on row order or micro-batch boundaries, and a
restart neither loses nor duplicates data.
"""
