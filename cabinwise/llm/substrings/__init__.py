"""Remove passages that occur in an earlier document, using one FM-index per shard."""

from cabinwise.llm.substrings.repeats import find_repeats, remove_repeats

__all__ = ["find_repeats", "remove_repeats"]
