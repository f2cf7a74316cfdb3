"""Reading the raw retail tables and deriving source states at a cutoff."""
