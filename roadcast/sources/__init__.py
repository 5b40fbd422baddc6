"""Data sources and sinks: input tables, the topic, the stores and the model registry."""
