"""Checkpointed Structured Streaming jobs of the lakehouse layers and of the
delivery-log stream."""
