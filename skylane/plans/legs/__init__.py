"""Analyses of the on-time (flight leg) records: punctuality, cancellations, aircraft days, quality."""
