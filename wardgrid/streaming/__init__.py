"""Tables that are updated incrementally with Structured Streaming.

Reports and counts can arrive weeks late and must still be included, so no watermark could safely
evict state. Instead, each micro-batch is merged into a stored table, rewriting only the affected
periods. All state therefore lives on shared storage, and the executors are stateless.
"""
