"""End-to-end computations over the domain tables, one module per domain."""
