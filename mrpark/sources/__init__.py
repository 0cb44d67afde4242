"""Typed table readers, CSV input and output, and the shared work folder."""
