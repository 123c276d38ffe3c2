"""Reading landed tables and writing curated, versioned outputs."""
