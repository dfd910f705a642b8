"""Streaming jobs that incrementally update tables from file sources.

Late rows must never be dropped, and a duplicate may arrive years after the original. This rules out watermarks, and
without one Spark's state store would grow without bound. These jobs keep their state in narrow warehouse tables
instead, and each micro-batch reads only the dates it affects. Every step is idempotent, so Spark can safely replay a
micro-batch after a failure.
"""
