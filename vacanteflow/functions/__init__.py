"""Column expressions shared by the operators: JSON values, text repair and dates."""
