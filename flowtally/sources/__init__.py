"""Reading tables and writing job outputs."""
