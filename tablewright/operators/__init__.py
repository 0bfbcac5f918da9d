"""Table operators. Each takes a DataFrame as its first argument, so it also works with ``DataFrame.transform``."""
