"""revlens: product-review analytics on Spark.

The library cleans a raw product catalogue and a raw review log into curated
Parquet tables, derives reports (review volume, sales proxy, leading brands,
active, loyal and helpful reviewers), cuts review extracts per device family and
per brand for sentiment analysis, and offers data-quality audits, approximate
summaries, link-graph analyses, streaming ingestion and a sentiment model.

Every transformation is a function from DataFrames to a DataFrame built from
Spark's own operators, so Catalyst plans, prunes and pushes down the work and the
same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
