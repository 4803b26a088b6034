"""Operators: feature preparation, sampling, neighbour search, learners, ensembles, metrics, explanations."""
