"""Batch jobs that read sources, apply operators and write to stores. Each is safe to interrupt and rerun."""
