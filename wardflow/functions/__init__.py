"""Column expressions: exact time arithmetic, the variable dictionary, text measures."""
