"""Named queries over a folder of raw input tables.

Each function takes a SparkSession and the folder holding
``product_meta.parquet``, ``review_log.parquet`` and ``family_rules.parquet``
and returns a lazy DataFrame (jobs that must publish files run them and return
a summary). The curated tables are derived from the raw ones in the same plan,
so Catalyst prunes every query down to the raw columns it needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.plans import (
    approx,
    audits,
    baskets,
    bursts,
    catalogue,
    etl,
    extracts,
    forecast,
    graphs,
    jobs,
    ratings,
    reports,
    reviewers,
    sentiment,
    stats,
    wording,
)
from revlens.sources import storage
from revlens.sources.readers import SourceTables, read_products, read_reviews
from revlens.sources.writers import write_extract
from revlens.streaming import reviews as streams


# Where the example of a second delivery starts: 2018-01-01 in seconds since 1970.
NEW_DELIVERY = 1_514_764_800


def _curated(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    tables = SourceTables(spark, folder)
    return etl.clean_reviews(tables.review_log()), etl.clean_products(tables.product_meta())


def _stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as unpartitioned Parquet to a fresh folder and read back."""
    spark = df.sparkSession
    out = storage.new_scratch_path(spark, label)
    write_extract(df, out)
    return spark.read.schema(df.schema).parquet(out)


# ---------------------------------------------------------------- cleaning

# Like the other jobs below, these write into a fresh folder under the
# session's shared checkpoint folder and return the table read back.


def clean_products(spark: SparkSession, folder: str, thousands: bool = False) -> DataFrame:
    """Writes the curated catalogue: kept records with cleaned category and parsed price."""
    out = storage.new_scratch_path(spark, "products")
    jobs.clean_products_job(SourceTables(spark, folder).product_meta(), out, thousands=thousands)
    return read_products(spark, out)


def clean_products_thousands(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the curated catalogue, reading `1,299.00`-style prices at full value."""
    return clean_products(spark, folder, thousands=True)


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the curated reviews of all years with parsed dates and year/month keys."""
    out = storage.new_scratch_path(spark, "reviews")
    jobs.clean_reviews_job(SourceTables(spark, folder).review_log(), out)
    return read_reviews(spark, out)


def clean_reviews_for_year(spark: SparkSession, folder: str, year: int = 2016) -> DataFrame:
    """Writes the curated reviews of one review year (default 2016) to a table of their own."""
    out = storage.new_scratch_path(spark, "reviews")
    return read_reviews(spark, jobs.clean_reviews_for_year_job(SourceTables(spark, folder).review_log(), out, year))


def product_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the raw catalogue records the clean drops, with the reason."""
    return _stored(etl.product_rejects(SourceTables(spark, folder).product_meta()), "product-rejects")


def review_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the raw reviews whose date cannot be read, with the reason."""
    return _stored(etl.review_rejects(SourceTables(spark, folder).review_log()), "review-rejects")


def enriched_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Every review paired with every usable product record of its asin."""
    return etl.enriched_reviews(*_curated(spark, folder))


# ---------------------------------------------------------------- reports


def category_count(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched reviews per category and month."""
    return reports.category_count(*_curated(spark, folder))


def top_5_reviewers_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts of the five most active reviewers of all time."""
    return reports.top_5_reviewers_trend(_curated(spark, folder)[0])


def top_5_brands_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The five most reviewed brands of each category."""
    return reports.top_5_brands_per_category(*_curated(spark, folder))


def top_5_loyal_reviewers_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, the five largest (reviewer, brand) review counts, with names."""
    return reports.top_5_loyal_reviewers_by_category(*_curated(spark, folder))


def top_10_most_spent_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten reviewers with the highest summed list price, one row per name."""
    return reports.top_10_most_spent_reviewers(*_curated(spark, folder))


def top_10_most_spent_reviewers_one_name(spark: SparkSession, folder: str) -> DataFrame:
    """The ten top spenders, one row each with the smallest name."""
    return reports.top_10_most_spent_reviewers(*_curated(spark, folder), one_name=True)


def sales_per_category_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Summed list price of reviewed products per category and month."""
    return reports.sales_per_category_year_month(*_curated(spark, folder))


def top_5_brand_with_5_4_rating(spark: SparkSession, folder: str) -> DataFrame:
    """The five (category, brand) pairs with most ratings of 4 or 5, overall."""
    return reports.top_5_brand_with_5_4_rating(*_curated(spark, folder))


def top_5_brand_with_1_2_3_rating(spark: SparkSession, folder: str) -> DataFrame:
    """The five (category, brand) pairs with most ratings of 3 or less, overall."""
    return reports.top_5_brand_with_1_2_3_rating(*_curated(spark, folder))


def top_5_brand_with_5_4_rating_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, the five brands with most ratings of 4 or 5."""
    return reports.top_5_brand_with_5_4_rating(*_curated(spark, folder), per_category=True)


def top_5_brand_with_1_2_3_rating_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, the five brands with most ratings of 3 or less."""
    return reports.top_5_brand_with_1_2_3_rating(*_curated(spark, folder), per_category=True)


def top_10_helpful_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten reviewers with most helpful votes (plain-number votes only)."""
    return reports.top_10_helpful_reviewers(_curated(spark, folder)[0])


def top_10_helpful_reviewers_thousands(spark: SparkSession, folder: str) -> DataFrame:
    """Helpful-vote leaders reading `1,204`-style votes at full value."""
    return reports.top_10_helpful_reviewers(_curated(spark, folder)[0], thousands=True)


def top_10_helpful_reviewers_one_name(spark: SparkSession, folder: str) -> DataFrame:
    """Helpful-vote leaders, one row each with the smallest name."""
    return reports.top_10_helpful_reviewers(_curated(spark, folder)[0], one_name=True)


def reviewer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (reviewer id, display name) pairs."""
    return reports.reviewer_names(SourceTables(spark, folder).review_log())


# ---------------------------------------------------------------- audits


def parsed_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw price text with its parsed value and record count."""
    return audits.parsed_prices(SourceTables(spark, folder).product_meta())


def parsed_review_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw review date text with its parsed date and row count."""
    return audits.parsed_review_dates(SourceTables(spark, folder).review_log())


def clean_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw category with its cleaned value and record count."""
    return audits.clean_categories(SourceTables(spark, folder).product_meta())


def duplicate_product_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Product keys delivered more than once, with record and variant counts."""
    return audits.duplicate_product_keys(SourceTables(spark, folder).product_meta())


def duplicate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows delivered more than once, with their number of copies."""
    return audits.duplicate_reviews(SourceTables(spark, folder).review_log())


def reviewer_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewers with two or more display names, and the names."""
    return audits.reviewer_name_variants(SourceTables(spark, folder).review_log())


def orphan_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewed asins without a usable catalogue record, with review counts."""
    tables = SourceTables(spark, folder)
    return audits.orphan_reviews(tables.review_log(), tables.product_meta())


def review_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row quality summary of the raw review log."""
    tables = SourceTables(spark, folder)
    return audits.review_quality_summary(tables.review_log(), tables.product_meta())


def reviewer_first_last_review(spark: SparkSession, folder: str) -> DataFrame:
    """First and last review date and active months per reviewer."""
    return reviewers.reviewer_first_last_review(_curated(spark, folder)[0])


def reviewer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each year's new reviewers who still write in later years."""
    return reviewers.reviewer_retention(_curated(spark, folder)[0])


def copied_review_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Review texts that several reviewers posted."""
    return reviewers.copied_review_texts(SourceTables(spark, folder).review_log())


def review_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a product got far more reviews than usual."""
    return bursts.review_bursts(_curated(spark, folder)[0])


def trusted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Sets suspect reviews aside; returns every product's rating with and without them."""
    return jobs.trusted_ratings_job(_curated(spark, folder)[0], storage.new_scratch_path(spark, "trusted"))


def fair_product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Product ratings corrected for how strictly each reviewer rates."""
    return ratings.fair_product_ratings(SourceTables(spark, folder).review_log())


def five_core_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews of the core in which every reviewer and product has at least five partners."""
    return ratings.five_core_reviews(_curated(spark, folder)[0])


# ---------------------------------------------------------------- statistics


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched reviews per category, brand and star rating."""
    return stats.rating_histogram(*_curated(spark, folder))


def rating_trend_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Review count and mean rating per category and month."""
    return stats.rating_trend_per_category(*_curated(spark, folder))


def verified_review_share(spark: SparkSession, folder: str) -> DataFrame:
    """Verified-purchase share per category and review year."""
    return stats.verified_review_share(*_curated(spark, folder))


def price_stats_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue price statistics per category."""
    return stats.price_stats_per_category(_curated(spark, folder)[1])


def helpful_votes_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Readable helpful votes, voted reviews and their share per category and year."""
    return stats.helpful_votes_per_category(*_curated(spark, folder))


def brand_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Review count and mean rating per category, brand and month."""
    return stats.brand_rating_trend(*_curated(spark, folder))


def category_tree_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Products, reviews and mean rating at every node of the catalogue's category tree."""
    tables = SourceTables(spark, folder)
    return catalogue.category_tree_totals(tables.review_log(), tables.product_meta())


def one_record_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the catalogue merged to one record per product, with one spelling per brand."""
    out = storage.new_scratch_path(spark, "merged")
    products = _curated(spark, folder)[1]
    jobs.one_record_per_product_job(products, out)
    schema = catalogue.one_record_per_product(products).schema
    return spark.read.schema(schema).parquet(out).select(schema.fieldNames())


def review_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected reviews per category for each month from October 2017 to September 2018."""
    return forecast.review_forecast(*_curated(spark, folder))


def sales_proxy_check(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of sales rank and review count in every category."""
    tables = SourceTables(spark, folder)
    storage.ensure_checkpoint_dir(spark)
    return catalogue.sales_proxy_check(tables.review_log(), tables.product_meta())


def complaint_words_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, the ten words that set poor reviews apart from good ones."""
    return wording.complaint_words_per_category(*_curated(spark, folder))


def review_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Topics of the device families' reviews and their monthly shares."""
    return wording.review_topics(*_curated(spark, folder), SourceTables(spark, folder).family_rules())


# ---------------------------------------------------------------- what goes together


def products_reviewed_together(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of products that the same people review, a row per product in a set."""
    return baskets.products_reviewed_together(SourceTables(spark, folder).review_log())


# ---------------------------------------------------------------- extracts


# These, too, write what they return.


def _device_extract(spark: SparkSession, folder: str, family: str) -> DataFrame:
    out = storage.new_scratch_path(spark, "devices")
    return spark.read.parquet(jobs.family_extract_job(*_curated(spark, folder), family, out))


def _family_extracts(spark: SparkSession, folder: str, years: tuple[int, int] | None = None) -> DataFrame:
    """Writes a folder per family of the rule table and returns them together, with the family."""
    rules = SourceTables(spark, folder).family_rules()
    written = jobs.family_extracts_job(*_curated(spark, folder), rules, storage.new_scratch_path(spark, "devices"), years)
    parts = [spark.read.parquet(path).withColumn("family", F.lit(family)) for family, path in written.items()]
    return reduce(DataFrame.unionByName, parts)


def extract_echo(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews of voice-speaker devices."""
    return _device_extract(spark, folder, "echo")


def extract_fire_tv_stick(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews of streaming-stick devices."""
    return _device_extract(spark, folder, "fire_tv_stick")


def extract_fire_tv(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews of streaming-box devices, streaming sticks excluded."""
    return _device_extract(spark, folder, "fire_tv")


def extract_fire_tablets(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews of tablet devices."""
    return _device_extract(spark, folder, "fire_tablets")


def extract_security_cameras(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews of security-camera devices."""
    return _device_extract(spark, folder, "security_cameras")


def extract_tap(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews of portable-speaker devices."""
    return _device_extract(spark, folder, "tap")


def extract_kindle(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews of e-reader devices."""
    return _device_extract(spark, folder, "kindle")


def extract_families(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews of every family of the folder's rule table, with the family."""
    return _family_extracts(spark, folder)


def extract_years(spark: SparkSession, folder: str) -> DataFrame:
    """The stored voice-speaker extract cut to the review years 2017-2018."""
    out = storage.new_scratch_path(spark, "devices")
    whole = jobs.family_extract_job(*_curated(spark, folder), "echo", out)
    jobs.extract_years_job(spark, whole, f"{whole}_years")
    return spark.read.parquet(f"{whole}_years")


def sentiment_input_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """All family extracts cut to 2017-2018, with the family."""
    return _family_extracts(spark, folder, extracts.SENTIMENT_YEARS)


def family_review_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly reviews, mean rating and verified reviews per device family."""
    reviews, products = _curated(spark, folder)
    return extracts.family_review_trend(reviews, products, SourceTables(spark, folder).family_rules())


def extract_brand(spark: SparkSession, folder: str, category: str = "Electronics", brand: str = "Amazon") -> DataFrame:
    """All reviews with product columns of one category and brand."""
    out = storage.new_scratch_path(spark, "brand")
    jobs.brand_extract_job(*_curated(spark, folder), category, brand, out)
    return spark.read.parquet(out)


def extract_brands_batch(spark: SparkSession, folder: str, min_reviews: int = 1000) -> DataFrame:
    """Brand extracts of every (category, brand) pair with enough reviews, a folder per pair."""
    out = storage.new_scratch_path(spark, "brands")
    reviews, products = _curated(spark, folder)
    jobs.brand_extracts_batch_job(reviews, products, out, min_reviews)
    # Without a qualifying pair there is no file to take the columns from.
    schema = etl.enriched_reviews(reviews, products).schema
    return spark.read.schema(schema).parquet(out).select(schema.fieldNames())


# ---------------------------------------------------------------- jobs
# These run a publishing job into a fresh folder below the session's shared
# checkpoint folder and return what the job produced.


def all_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the nine reports as single JSON files; returns (report, rows)."""
    reviews, products = _curated(spark, folder)
    return jobs.publish_reports(reviews, products, storage.new_scratch_path(spark, "reports"))


def raw_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Writes both curated tables, the nine reports and the device extracts; returns (kind, output, rows)."""
    tables = SourceTables(spark, folder)
    out = storage.new_scratch_path(spark, "all")
    return jobs.raw_to_reports(spark, tables.product_meta(), tables.review_log(), tables.family_rules(), out)


def update_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the reports of all reviews before 2018, takes in the rest and returns what changed."""
    tables = SourceTables(spark, folder)
    out = storage.new_scratch_path(spark, "updated")
    raw, later = tables.review_log(), F.coalesce(F.col("unixReviewTime") >= NEW_DELIVERY, F.lit(False))
    jobs.all_reports_pipeline(spark, tables.product_meta(), raw.where(~later), out)
    return jobs.update_reports(spark, raw.where(later), out)


def consolidate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the per-year review tables, merges them, returns the merged table."""
    raw = SourceTables(spark, folder).review_log()
    base = storage.new_scratch_path(spark, "years")
    year_tables = jobs.year_tables_job(raw, f"{base}/reviews", jobs.years_to_merge(raw))
    jobs.consolidate_reviews(spark, year_tables, f"{base}/all")
    return read_reviews(spark, f"{base}/all")


def resume_review_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the restartable year-by-year review clean; returns its table."""
    raw = SourceTables(spark, folder).review_log()
    table = jobs.resume_review_etl(raw, storage.new_scratch_path(spark, "resume"))
    return read_reviews(spark, table)


# ---------------------------------------------------------------- approximate


def approx_distinct_reviewers_per_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct reviewers per category and month."""
    return approx.approx_distinct_reviewers_per_category_month(*_curated(spark, folder))


def approx_price_quantiles_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile price per category."""
    return approx.approx_price_quantiles_per_category(*_curated(spark, folder))


def approx_heavy_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewers with at least 0.1% of all reviews, from a bounded summary."""
    return approx.approx_heavy_reviewers(SourceTables(spark, folder).review_log())


def approx_reviews_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most reviewed products with upper-bound counts."""
    return approx.approx_reviews_per_product(SourceTables(spark, folder).review_log())


def stratified_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A one-percent sample of enriched reviews, at the same rate in every category."""
    return approx.stratified_review_sample(*_curated(spark, folder))


# ---------------------------------------------------------------- link graphs


def also_buy_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of products in the also-bought graph."""
    return graphs.also_buy_rank(SourceTables(spark, folder).product_meta())


def co_purchase_components(spark: SparkSession, folder: str) -> DataFrame:
    """Product clusters through also-bought and also-viewed links."""
    return graphs.co_purchase_components(SourceTables(spark, folder).product_meta())


def co_review_components(spark: SparkSession, folder: str) -> DataFrame:
    """Product clusters through shared reviewers."""
    return graphs.co_review_components(SourceTables(spark, folder).review_log())


# ---------------------------------------------------------------- streaming
# Each runs its streaming job over the review files that have arrived (here
# the raw review table of the folder), with checkpoint and output in a fresh
# folder below the session's checkpoint folder, and returns the output.


def _review_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streams.read_review_stream(spark, f"{folder.rstrip('/')}/review_log*.parquet")


def review_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streams raw review files into the curated table; returns the table."""
    base = storage.new_scratch_path(spark, "ingest")
    job = streams.review_ingest_stream(_review_stream(spark, folder), f"{base}/table", f"{base}/checkpoint")
    streams.run_available(job)
    return read_reviews(spark, f"{base}/table")


def dedup_review_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streams raw reviews, dropping repeated deliveries; returns the table."""
    base = storage.new_scratch_path(spark, "dedup")
    job = streams.dedup_review_stream(_review_stream(spark, folder), f"{base}/table", f"{base}/checkpoint")
    streams.run_available(job)
    return read_reviews(spark, f"{base}/table")


def category_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running review counts per category and month; returns the latest version."""
    base = storage.new_scratch_path(spark, "catcount")
    products = etl.clean_products(SourceTables(spark, folder).product_meta())
    streams.run_available(
        streams.category_count_stream(_review_stream(spark, folder), products, f"{base}/out", f"{base}/checkpoint")
    )
    return spark.read.parquet(streams.latest_version(spark, f"{base}/out"))


def top_reviewers_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running leaderboard of the five most active reviewers; returns the latest board."""
    base = storage.new_scratch_path(spark, "leaders")
    job = streams.top_reviewers_stream(_review_stream(spark, folder), f"{base}/out", f"{base}/checkpoint")
    streams.run_available(job)
    return spark.read.parquet(streams.latest_version(spark, f"{base}/out"))


def monthly_counts_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly review counts by event time with a lateness allowance."""
    base = storage.new_scratch_path(spark, "monthly")
    streams.run_available(
        streams.monthly_counts_watermarked(_review_stream(spark, folder), f"{base}/table", f"{base}/checkpoint")
    )
    return spark.read.parquet(f"{base}/table")


# ---------------------------------------------------------------- sentiment


def review_sentiment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment predictions for labelled 2017-2018 reviews from a model trained up to 2016."""
    return sentiment.review_sentiment_model(_curated(spark, folder)[0])


def family_sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of positive predictions per device family, 2017-2018."""
    reviews, products = _curated(spark, folder)
    return sentiment.family_sentiment_trend(reviews, products, SourceTables(spark, folder).family_rules())
