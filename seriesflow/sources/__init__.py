"""Sources and sinks: declared-schema table reads and the TFRecord format."""
