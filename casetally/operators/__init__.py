"""Generic DataFrame transformations, parameterised by keys and measures so they work on any table."""
