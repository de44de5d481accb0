"""Table readers, fetching and landing, CSV parsing, migration and curated merges."""
