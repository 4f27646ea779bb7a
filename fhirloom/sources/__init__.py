"""Reading source tables and lookups; writing tables, CSV and JSON Lines."""
