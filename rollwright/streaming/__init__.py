"""Keeping converted tables current from streams of legacy rows."""

from rollwright.streaming.taxable_stream import (
    compact_taxable,
    run_taxable_values_stream,
    read_current_taxable,
    start_taxable_stream,
    taxable_stream_rows,
)

__all__ = ["compact_taxable", "run_taxable_values_stream", "read_current_taxable", "start_taxable_stream", "taxable_stream_rows"]
