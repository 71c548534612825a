"""Financial calculations implemented as DataFrame transformations."""
