"""ludex: consolidate many accounts' game libraries from several stores with Spark.

Raw fetches of five store APIs (owned games, achievements, wishlists, products, trophies,
play summaries, title histories) are flattened into staging tables, promoted into a
cross-store model of entities and links, matched to an external catalogue, enriched
(metadata, store availability, user preferences) and served through analytic views
(grid, configurable list, detail, profile). Every step is a DataFrame job.
"""

__version__ = "0.1.0"
