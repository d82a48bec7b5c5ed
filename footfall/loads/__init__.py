"""Batch jobs that build and maintain tables. All of them are safe to rerun after a failure."""
