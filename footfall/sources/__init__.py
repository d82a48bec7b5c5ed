"""Sources and sinks: tables, text files, message topics, the console and shared scratch storage."""
