"""Emission, hull, track, traffic and weather analytics built on the cleaned tables."""
