"""Persistence between job steps: checkpoints, scratch folders and stored tables."""
