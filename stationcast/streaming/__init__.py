"""Structured Streaming jobs with the same calling convention as the batch jobs in ``stationcast.plans``.

Readings may arrive days late and must still be processed, but a watermark would drop them. These jobs therefore
keep their state in day-partitioned tables rather than in an unbounded state store, and each micro-batch reads
only the partitions it affects.
"""
