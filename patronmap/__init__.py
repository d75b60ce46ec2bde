"""Customer analytics and segmentation on Spark, from raw invoice lines to named, scored segments."""

__version__ = "0.1.0"
