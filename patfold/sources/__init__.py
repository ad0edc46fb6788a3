"""Readers for the input tables, each with an explicit schema."""
