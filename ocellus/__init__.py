"""Loading, maintenance and analytics of an eyewear chain's data on Apache Spark."""

__version__ = "0.1.0"
