"""Training-data operators: filtering, deduplicating, mixing and sharding text."""
