"""Data sources and sinks: feed files, the table store and the shared work folder."""
