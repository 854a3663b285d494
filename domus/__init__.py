"""domus: Spark jobs that turn raw property-listing files into analysis-ready tables."""

__version__ = "0.1.0"
