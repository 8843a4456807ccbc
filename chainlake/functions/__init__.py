"""Column expressions shared by every layer: quantity decoding, JSON schemas, keys."""
