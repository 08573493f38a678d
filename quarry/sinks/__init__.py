"""Writers: staged tables, versioned tables with an atomic pointer, idempotent batch outputs."""
