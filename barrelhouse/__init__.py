"""Spark pipeline for oil and gas production data, from raw CSV files to validated data marts."""

from barrelhouse.feeds import FEEDS, GAS, KEY, OIL, Feed
from barrelhouse.runs import Run

__all__ = ["FEEDS", "GAS", "KEY", "OIL", "Feed", "Run"]
