"""Source schemas, extracts, table storage and snapshot access."""
