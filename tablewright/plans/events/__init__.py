"""Queries on event sequences: users' earliest events and changes in a page's HTTP status."""
