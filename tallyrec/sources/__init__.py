"""Data sources and sinks: tables, text files, streaming feeds and the persisted tables that jobs maintain."""
