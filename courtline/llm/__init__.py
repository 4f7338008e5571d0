"""Training-data operators: shuffle, redact, score, deduplicate, tokenize and pack text."""
