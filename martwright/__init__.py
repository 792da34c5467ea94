"""Turn raw tables into tested, audited data marts with PySpark."""

__version__ = "0.1.0"
