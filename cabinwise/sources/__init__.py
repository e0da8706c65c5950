"""Readers and writers: declared schemas, raw exports, requests and run records."""
