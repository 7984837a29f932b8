"""panelkit: Spark jobs for a monthly household-usage panel.

The package loads CSV deliveries into a typed raw panel, stages it, checks its
quality in one pass, fills missing usage by a cascade of exact group medians or
by a ridge regression while recording which rows were filled, evaluates those
models, reports distributions, seasonality and correlations, and publishes
views restricted by row and by column.

Everything is a DataFrame-to-DataFrame function on Spark; column names and
rules come from :mod:`panelkit.preset` and can be overridden by callers.
"""

__version__ = "0.1.0"
