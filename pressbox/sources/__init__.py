"""Table sources and sinks: declared schemas, readers, accessors and stores."""
