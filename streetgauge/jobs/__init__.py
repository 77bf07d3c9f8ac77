"""Job entry points. Every job takes a SparkSession and a data directory, and returns a DataFrame.

The directory is either a warehouse, which jobs update in place, or a read-only export, in which case writes
go to a scratch warehouse. See ``sources.warehouse``. Additional options are passed as keyword arguments.
"""
