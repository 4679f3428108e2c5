"""Data sources and sinks: topics, CSV deliveries, databases and the data lake."""
