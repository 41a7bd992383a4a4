"""Batch jobs that turn portal records into exports, raw rows, lots and data marts."""
