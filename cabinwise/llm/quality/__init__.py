"""Text quality classifier based on learned subword embeddings."""

from cabinwise.llm.quality.classifier import fit_quality, score_quality
from cabinwise.llm.quality.model import QualityModel, Settings

__all__ = ["QualityModel", "Settings", "fit_quality", "score_quality"]
