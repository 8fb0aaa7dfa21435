"""Spark-native multi-touch marketing attribution.

From sessions, session costs and conversions the library builds customer
journeys, credits every session of a journey with per-channel initializer,
holder and closer weights, optionally redistributes that credit inside the
journey, and reports cost, credited revenue, cost per order (CPO) and return
on ad spend (ROAS) per channel and day.

Every step is a ``DataFrame -> DataFrame`` function; only the sinks in
``creditpath.sources`` and the runs in ``creditpath.plans`` trigger actions.
"""

__all__ = ["schemas"]
