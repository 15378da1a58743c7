"""Column expressions shared by the operators: text cleaning, keyed split
hashes and distribution functions for the significance tests."""
