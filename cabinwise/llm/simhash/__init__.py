"""Near-duplicate detection with SimHash fingerprints and a hierarchical index in Gray code order."""

from cabinwise.llm.simhash.grouping import (
    drop_near_copies,
    find_near_copies,
    link_fingerprints,
)

__all__ = ["drop_near_copies", "find_near_copies", "link_fingerprints"]
