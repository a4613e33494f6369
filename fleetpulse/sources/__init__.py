"""Sources and sinks: table readers, the CSV extract parser and table writers."""
