"""Readers for the business tables and their canonical cleaned forms."""
