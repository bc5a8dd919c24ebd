"""Table-level DataFrame operators of the silver and gold layers."""
