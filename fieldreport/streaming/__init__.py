"""Continuously maintained metrics read from the fact tables as streams."""
