"""Wine production and sales: functional dependencies, normalization and queries on the normalized tables."""
