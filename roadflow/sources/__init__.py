"""Data sources and sinks: input tables, the data lake, the message queue and the warehouse."""
