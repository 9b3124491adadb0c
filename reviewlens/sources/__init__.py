"""Readers, decoders and writers for landed review data."""
