"""tallyhouse: a Spark-native sales warehouse.

Raw CRM and ERP extracts are loaded into typed Bronze tables (rows breaking the
declared text widths are quarantined), cleaned into Silver, published as a
sales star schema in Gold (customer and product dimensions plus a sales fact),
and checked for uniqueness and referential integrity. Analytics marts,
data-quality profiles, incremental (streaming) ingest, sketches and models
are built on top of the same tables.

Every step is a function from DataFrames to a DataFrame so that Catalyst plans
the whole chain; only the jobs in :mod:`tallyhouse.jobs` and
:mod:`tallyhouse.streaming` write anything.
"""

from datetime import date

#: The run date used when a caller passes none. Cleansing rules that look at
#: "today" (future birth dates, the Silver load stamp, recency) read it.
DEFAULT_AS_OF = date(2025, 1, 1)

__all__ = ["DEFAULT_AS_OF"]
