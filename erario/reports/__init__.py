"""Analyses of the analytical tables. Each takes a session and a folder of raw or built tables."""
