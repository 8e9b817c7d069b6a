"""Jobs that connect sources, operators and sinks."""
