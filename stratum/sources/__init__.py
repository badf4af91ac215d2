"""Sources and sinks: input tables, the layered lake and the raw-layer load."""
