"""Exact analyses of customers, cinemas, movies and sales."""
