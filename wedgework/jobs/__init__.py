"""Batch jobs that read and write storage: text processing, resumable stages and table maintenance."""
