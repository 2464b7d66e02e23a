"""DataFrame transformations. They never read the system clock or modify stored tables.

Most are lazy. Those that reuse an intermediate result first materialize it in the scratch directory.
"""
