"""Utilities for scaling jobs on a cluster: size limits, reliable checkpoints and skew-resistant joins."""
