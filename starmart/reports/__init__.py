"""The eight standard reports at both fact levels, and corrected versions of four of them.

Each report is a function that takes a `Warehouse`, whether stored or not, and has a corresponding
job that runs it on the source tables.
"""
