"""Jobs: compositions of operators that read the raw tables and write result tables."""
