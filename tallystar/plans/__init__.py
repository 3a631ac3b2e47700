"""Batch jobs. Each takes storage locations, composes operators and commits its output tables together."""
