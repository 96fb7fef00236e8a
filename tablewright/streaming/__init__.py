"""Structured Streaming jobs for the live order feed and for folders of incoming CSV exports.

Each job stores its tables and checkpoint in one folder and can be stopped at any time. A replayed
micro-batch overwrites the same step of each table, so no rows are lost or duplicated.
No job uses a watermark, because late-arriving rows must always be processed.
"""
