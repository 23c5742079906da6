"""rollwright: convert and audit a county property-tax appraisal roll with Spark.

The package turns wide, loosely typed legacy appraisal tables into a normalised,
year-partitioned model (owners, properties, taxing units, exemptions, taxable
values, buildings, land, business assets, sales and appeals) and reconciles the
result against its source.

Layout:

* ``sources``   -- declared schemas, readers for the legacy tables, landing and sinks.
* ``functions`` -- column expressions for dirty text, packed dates, numbers and flags.
* ``operators`` -- reusable DataFrame operators (latest version, best match, as-of
  joins, pivots, ordered lists, re-runnable loads).
* ``plans``     -- the conversion jobs and audits, one function per output table.
* ``streaming`` -- keeping the taxable table current from a stream of account rows.
"""

from rollwright.config import RunConfig

__all__ = ["RunConfig"]
