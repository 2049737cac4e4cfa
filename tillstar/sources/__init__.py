"""Sources and sinks: declared table contracts, raw source reading, CSV ingestion and layer storage with load logs."""
