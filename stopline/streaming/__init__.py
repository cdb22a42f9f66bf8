"""Streaming jobs that incrementally update stored tables.

Rows can arrive weeks late and must not be dropped, so no job uses a watermark. Spark's state store
is used only where state is bounded by the number of time periods. State that grows with data volume
is kept in the stored tables, and each micro-batch reads only the partitions it affects.
"""
