"""Extracts and analyses composed from the operators."""
