"""Detect credentials in text using pattern matching and randomness tests."""

from cabinwise.llm.secrets.scanning import PATTERN_KINDS, find_secrets

__all__ = ["PATTERN_KINDS", "find_secrets"]
