"""Column expressions that return null for unparseable input, whether or not ANSI mode is enabled."""
