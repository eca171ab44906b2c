"""Paths and working folders on any file system accessible to the Spark session."""
