"""Queries on films, actors and the roles that link them."""
