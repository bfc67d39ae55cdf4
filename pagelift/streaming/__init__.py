"""Structured Streaming jobs.

Each job stores its tables and checkpoints under ``out_dir``. When restarted with the same directory, it resumes
where it stopped without losing or duplicating rows.
"""
