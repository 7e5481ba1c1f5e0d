"""Patient jobs: lookups, summaries, histories and deduplication."""
