"""Generic DataFrame operators, independent of the financial domain."""
