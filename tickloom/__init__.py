"""Trade surveillance and exchange-rate history on PySpark."""

__version__ = "0.2.0"
