"""Sources and sinks: declared tables, topics, scratch storage and result tables."""
