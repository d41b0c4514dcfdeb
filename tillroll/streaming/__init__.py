"""Structured Streaming jobs over landed files.

Each job reads a folder of landed Parquet files as a stream, keeps its
progress (and any aggregation state) in a checkpoint below the shared
folder, and writes its result so that stopping and restarting at any point
gives the same final table. ``trigger`` defaults to processing everything
available and stopping, which is also how a scheduled run drains a backlog.
"""
