"""Banking transaction analytics on PySpark: turns landed files into validated reports, exact to the cent."""

__version__ = "0.1.0"
