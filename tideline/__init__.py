"""Event-time analytics for Spark tables and Structured Streaming inputs.

Event tables share four columns: ``seq`` (unique arrival sequence number), ``event_time`` (producer
timestamp), ``arrival_time`` (log append timestamp) and ``partition_no`` (log partition).
"""

__version__ = "0.1.0"
