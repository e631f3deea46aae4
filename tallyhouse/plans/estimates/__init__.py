"""Sketch- and sample-based approximations of queries that are expensive to compute exactly."""
