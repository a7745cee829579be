"""Column expressions shared by the operators: times, text, keys and rates."""
