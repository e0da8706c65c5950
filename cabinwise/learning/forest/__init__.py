"""Random forests that are trained, stored and scored in bounded-size chunks."""

from cabinwise.learning.forest.growth import ForestSettings
from cabinwise.learning.forest.model import Forest

__all__ = ["Forest", "ForestSettings"]
