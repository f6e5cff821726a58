"""Relational building blocks shared by the analytical jobs."""
