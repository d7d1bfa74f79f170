"""Customer segmentation and retention analytics on invoice lines, built on PySpark."""

__version__ = "0.2.0"
