"""Transformations from one warehouse layer to the next, shared by batch and streaming jobs."""
