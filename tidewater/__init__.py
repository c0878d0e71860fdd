"""tidewater: event analytics on Spark DataFrames.

Composable ``DataFrame -> DataFrame`` functions for click, sensor, login and
payment events: time and count windows, top-N rankings, rolling aggregates,
window and interval joins, payment reconciliation, sequence patterns, per-key
state and timers, late-data routing, and file and topic input. Every operator
works on batch tables; the ``tidewater.streaming`` package runs the same logic
incrementally on Structured Streaming.
"""

__version__ = "0.1.0"
