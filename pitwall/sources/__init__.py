"""Table scans with declared schemas, versioned tables, exports and the model bundle."""
