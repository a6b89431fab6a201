"""A PySpark dimensional warehouse for a travel agent's routes, tickets and memberships."""

__version__ = "0.1.0"
