"""Readers and writers for files, queues and databases.

All writers are append-only. Logs are extended with new directories, and results are superseded
by committing a new version, so an interrupted run never corrupts existing data.
"""
