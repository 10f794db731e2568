"""DataFrame transformations. None of them reads or writes a stored table.

By convention, a ``facts`` argument is a fact table with any number of imports per game, and a
``latest`` argument holds a single import per game, as returned by ``overview.last_data``.
"""
