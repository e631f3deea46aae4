"""Structured Streaming jobs that keep tables up to date as deliveries arrive.

Late data is always accepted, so there is no watermark that would let Spark evict state. Jobs that
need earlier rows store them in a table partitioned by day and read only the partitions that a
micro-batch affects; the rest of the history adds no memory or processing cost. Each run processes
the available data and stops, and any run can be interrupted and restarted.
"""
