"""Audience segmentation on Spark: a segment dictionary, daily device profiles and custom audiences."""

__version__ = "0.1.0"
