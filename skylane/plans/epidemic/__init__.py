"""Analyses of the daily state public-health feed and of travel beside it."""
