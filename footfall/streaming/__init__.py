"""Structured Streaming jobs.

Each ``run_*`` function is a restartable job with a source, an output folder and a checkpoint folder.
A companion function taking ``(spark, data_dir)`` replays a standard table through the job and returns
the job's output.
"""
