"""Feature encoding, the three model families, and model persistence."""
