"""Table schemas, readers, versioned writers and append-only sinks."""
