"""Near-duplicate detection among embeddings with an epsilon grid order join."""

from cabinwise.llm.vectors.grouping import group_similar_vectors

__all__ = ["group_similar_vectors"]
