"""Travel-booking analytics and flight-class prediction on Apache Spark."""

__version__ = "0.1.0"
