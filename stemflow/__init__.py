"""stemflow: a PySpark library that loads and maintains a flower-farm planning warehouse.

It reads raw movement, estimate, budget and master-data tables plus decoded
spreadsheet uploads, builds dimensions with stable surrogate keys, rolls
movements up into an hourly production fact, aligns estimates, projections
and budgets to the ISO-week calendar, and refreshes stored tables safely on
re-run (append, truncate, replace by key, replace a time slice), in batch or
with Structured Streaming.
"""

__version__ = "0.1.0"
