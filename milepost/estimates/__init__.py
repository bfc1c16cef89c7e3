"""Sketches, sampling and learned models for queries that are too expensive to compute exactly."""
