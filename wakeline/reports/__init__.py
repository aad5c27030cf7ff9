"""Vessel, fleet and weather reports built on the data marts."""
