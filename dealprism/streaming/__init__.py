"""Structured Streaming jobs that incrementally update tables as feed files arrive.

Clickstream jobs keep watermarked state. The other jobs must handle arbitrarily late data, so they
maintain a partitioned log instead and recompute only the keys affected by each micro-batch.
"""
