"""Gradient-boosted trees on the multi-class log loss."""

from cabinwise.learning.boosting.growth import BoostingSettings
from cabinwise.learning.boosting.model import BoostedTrees

__all__ = ["BoostedTrees", "BoostingSettings"]
