"""Text corpus preparation for LLM training: filtering, deduplication, cleaning and packing."""
