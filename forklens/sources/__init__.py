"""Sources and sinks: declared-schema table readers, list-file parsing,
history validation and report writers."""
