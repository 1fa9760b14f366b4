"""Batch jobs that read and write files: publishing, backfilling and updating stored tables."""
