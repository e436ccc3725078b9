"""Text preprocessing for LLM training: extraction, filtering, deduplication, mixing and output."""
