"""Analyses of monthly segment traffic: load factors, market shares, recovery and rankings."""
