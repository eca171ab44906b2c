"""Load, publish and analyse the data dumps of question-and-answer sites with Spark."""

__version__ = "0.1.0"
