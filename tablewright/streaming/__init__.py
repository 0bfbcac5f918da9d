"""Streaming versions of the batch jobs. Each processes new files and restarts without losing or duplicating rows."""
