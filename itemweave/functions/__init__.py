"""Column expressions and driver-side arithmetic shared by all operators."""
