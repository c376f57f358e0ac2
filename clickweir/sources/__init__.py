"""Sources and sinks: logs, raw text files, message topics and result tables."""
