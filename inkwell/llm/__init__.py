"""Training-data operators: extraction, filtering, deduplication, mixing, sharding and tokenization of text."""
