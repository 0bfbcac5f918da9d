"""Football matches and their goals."""
