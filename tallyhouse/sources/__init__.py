"""Sources and sinks: raw feeds, width validation and warehouse storage."""

from tallyhouse.sources.feeds import read_feed, read_feed_csv, read_feeds
from tallyhouse.sources.widths import accepted, fits_widths, width_violations

__all__ = ["accepted", "fits_widths", "read_feed", "read_feed_csv", "read_feeds",
           "width_violations"]
