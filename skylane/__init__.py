"""Skylane: Spark jobs that measure how a public-health crisis reshaped air travel.

The library cleans delivered flight on-time records, monthly segment traffic reports and a daily
state public-health feed, rolls them up per carrier, month and state-to-state route, joins them into
one reporting table and derives the operational, network and epidemic views built on top of it.
Every job is a plain DataFrame plan; nothing is collected to the driver.
"""

__version__ = "0.1.0"
