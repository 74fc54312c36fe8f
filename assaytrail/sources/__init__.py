"""Sources and sinks: typed table reads, stored files, report tables."""
