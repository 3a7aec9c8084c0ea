"""Structured Streaming jobs.

Jobs never drop late data, and each can restart from its checkpoint without data loss or
duplicates. Without a watermark, Spark's state store would retain every key indefinitely, so jobs
with an unbounded key space store their state in date-partitioned tables instead. Old partitions
add no processing cost until a late row updates them.
"""
