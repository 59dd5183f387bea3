"""Structured Streaming jobs that keep a store up to date as notes and patient records arrive.

Each job has two entry points. The `*_writer` function takes any streaming DataFrame and a store,
and returns a writer for the caller to set a trigger on and start. The `stream_*` function runs a
backfill: it replays a stored dataset in micro-batches and returns the result when it completes.
"""
