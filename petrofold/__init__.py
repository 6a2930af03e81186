"""Annual oil and gas well production analytics on Spark.

Ingests yearly production and completions tables, builds standard well ids,
rolls formation rows up to wells, computes oil-equivalent volumes, daily
rates and gas-oil ratios, classifies wells, joins the latest completions and
publishes versioned yearly reports, all as DataFrame transformations.
"""

__version__ = "0.1.0"
