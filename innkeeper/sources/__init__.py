"""Reading extracts and tables: declared-schema scans, increments, versioned tables."""
