"""Jobs and reports over the usage tables."""
