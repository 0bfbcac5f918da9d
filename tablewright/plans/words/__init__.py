"""Word counts over a collection of texts."""
