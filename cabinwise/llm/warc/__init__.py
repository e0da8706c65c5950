"""Web archives (WARC 1.1) with per-record compression using a shared dictionary."""

from cabinwise.llm.warc.archives import read_archives, resolve_revisits, write_archives

__all__ = ["read_archives", "resolve_revisits", "write_archives"]
