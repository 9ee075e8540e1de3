"""Streaming jobs that update tables as listing and attempt files arrive.

Unless polling is enabled, a job processes the available files and stops. Restarting it with the
same checkpoint resumes where it left off. Attempts can arrive months late, so no job uses a
watermark or drops late rows, and results do not depend on micro-batch boundaries.
"""
