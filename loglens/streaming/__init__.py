"""Structured Streaming versions of the analyses.

Input is a folder into which log files arrive as Parquet line tables
(``line_id, file_name, value``). Every job keeps its progress in a checkpoint
folder, so a stopped job restarts where it left off. Nothing counts twice (see
:mod:`loglens.streaming.tables`).
"""
