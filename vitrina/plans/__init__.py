"""Jobs that read the stored tables, run the operators and write their outputs."""
