"""Everything that touches storage: declared tables, CSV files, the warehouse and scratch space."""
