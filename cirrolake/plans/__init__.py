"""Batch jobs that move readings from the source service through Bronze and Silver to Gold."""
