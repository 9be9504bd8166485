"""Default keyword lists, lookup tables and forecast assumptions. Operators accept overrides for them."""
