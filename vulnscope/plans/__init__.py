"""End-to-end jobs that read inputs and publish tables.

A job that takes `location` and `target` updates the tables at `location` by default. If `target` is
given, `location` is read-only and the updates are committed at `target`. Every job commits its
changes atomically and is safe to rerun after an interruption, or after a write conflict with a
concurrent job on the same tables.
"""
