"""Every query with reference SQL, compared with DuckDB over the same raw
tables (as multisets, doubles to six decimals). The odd folder carries nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from revlens import queries as q
from revlens.plans import audits, bursts, catalogue, etl, extracts, reports, reviewers, stats, wording

from conftest import as_multiset, data_dir, duck

CASES = {
    "clean_products": (q.clean_products, etl.CLEAN_PRODUCTS_SQL),
    "clean_products_thousands": (q.clean_products_thousands, etl.CLEAN_PRODUCTS_THOUSANDS_SQL),
    "clean_reviews": (q.clean_reviews, etl.CLEAN_REVIEWS_SQL),
    "clean_reviews_for_year": (q.clean_reviews_for_year, etl.CLEAN_REVIEWS_2016_SQL),
    "product_rejects": (q.product_rejects, etl.PRODUCT_REJECTS_SQL),
    "review_rejects": (q.review_rejects, etl.REVIEW_REJECTS_SQL),
    "enriched_reviews": (q.enriched_reviews, etl.ENRICHED_REVIEWS_SQL),
    "category_count": (q.category_count, reports.CATEGORY_COUNT_SQL),
    "top_5_reviewers_trend": (q.top_5_reviewers_trend, reports.TOP_5_REVIEWERS_TREND_SQL),
    "top_5_brands_per_category": (q.top_5_brands_per_category, reports.TOP_5_BRANDS_PER_CATEGORY_SQL),
    "top_5_loyal_reviewers_by_category": (
        q.top_5_loyal_reviewers_by_category, reports.TOP_5_LOYAL_REVIEWERS_BY_CATEGORY_SQL),
    "top_10_most_spent_reviewers": (q.top_10_most_spent_reviewers, reports.TOP_10_MOST_SPENT_REVIEWERS_SQL),
    "top_10_most_spent_reviewers_one_name": (
        q.top_10_most_spent_reviewers_one_name, reports.TOP_10_MOST_SPENT_REVIEWERS_ONE_NAME_SQL),
    "sales_per_category_year_month": (q.sales_per_category_year_month, reports.SALES_PER_CATEGORY_YEAR_MONTH_SQL),
    "top_5_brand_with_5_4_rating": (q.top_5_brand_with_5_4_rating, reports.TOP_5_BRAND_WITH_5_4_RATING_SQL),
    "top_5_brand_with_1_2_3_rating": (q.top_5_brand_with_1_2_3_rating, reports.TOP_5_BRAND_WITH_1_2_3_RATING_SQL),
    "top_5_brand_with_5_4_rating_per_category": (
        q.top_5_brand_with_5_4_rating_per_category, reports.TOP_5_BRAND_WITH_5_4_RATING_PER_CATEGORY_SQL),
    "top_5_brand_with_1_2_3_rating_per_category": (
        q.top_5_brand_with_1_2_3_rating_per_category, reports.TOP_5_BRAND_WITH_1_2_3_RATING_PER_CATEGORY_SQL),
    "top_10_helpful_reviewers": (q.top_10_helpful_reviewers, reports.TOP_10_HELPFUL_REVIEWERS_SQL),
    "top_10_helpful_reviewers_thousands": (
        q.top_10_helpful_reviewers_thousands, reports.TOP_10_HELPFUL_REVIEWERS_THOUSANDS_SQL),
    "top_10_helpful_reviewers_one_name": (
        q.top_10_helpful_reviewers_one_name, reports.TOP_10_HELPFUL_REVIEWERS_ONE_NAME_SQL),
    "reviewer_names": (q.reviewer_names, reports.REVIEWER_NAMES_SQL),
    "parsed_prices": (q.parsed_prices, audits.PARSED_PRICES_SQL),
    "parsed_review_dates": (q.parsed_review_dates, audits.PARSED_REVIEW_DATES_SQL),
    "clean_categories": (q.clean_categories, audits.CLEAN_CATEGORIES_SQL),
    "duplicate_product_keys": (q.duplicate_product_keys, audits.DUPLICATE_PRODUCT_KEYS_SQL),
    "duplicate_reviews": (q.duplicate_reviews, audits.DUPLICATE_REVIEWS_SQL),
    "reviewer_name_variants": (q.reviewer_name_variants, audits.REVIEWER_NAME_VARIANTS_SQL),
    "orphan_reviews": (q.orphan_reviews, audits.ORPHAN_REVIEWS_SQL),
    "review_quality_summary": (q.review_quality_summary, audits.REVIEW_QUALITY_SUMMARY_SQL),
    "rating_histogram": (q.rating_histogram, stats.RATING_HISTOGRAM_SQL),
    "rating_trend_per_category": (q.rating_trend_per_category, stats.RATING_TREND_PER_CATEGORY_SQL),
    "verified_review_share": (q.verified_review_share, stats.VERIFIED_REVIEW_SHARE_SQL),
    "price_stats_per_category": (q.price_stats_per_category, stats.PRICE_STATS_PER_CATEGORY_SQL),
    "helpful_votes_per_category": (q.helpful_votes_per_category, stats.HELPFUL_VOTES_PER_CATEGORY_SQL),
    "brand_rating_trend": (q.brand_rating_trend, stats.BRAND_RATING_TREND_SQL),
    "reviewer_first_last_review": (q.reviewer_first_last_review, reviewers.REVIEWER_FIRST_LAST_REVIEW_SQL),
    "reviewer_retention": (q.reviewer_retention, reviewers.REVIEWER_RETENTION_SQL),
    "copied_review_texts": (q.copied_review_texts, reviewers.COPIED_REVIEW_TEXTS_SQL),
    "category_tree_totals": (q.category_tree_totals, catalogue.CATEGORY_TREE_TOTALS_SQL),
    "sales_proxy_check": (q.sales_proxy_check, catalogue.SALES_PROXY_CHECK_SQL),
    "complaint_words_per_category": (q.complaint_words_per_category, wording.COMPLAINT_WORDS_PER_CATEGORY_SQL),
    "review_bursts": (q.review_bursts, bursts.REVIEW_BURSTS_SQL),
    "one_record_per_product": (q.one_record_per_product, catalogue.ONE_RECORD_PER_PRODUCT_SQL),
    "trusted_ratings": (q.trusted_ratings, bursts.TRUSTED_RATINGS_SQL),
    "extract_echo": (q.extract_echo, extracts.EXTRACT_FAMILY_SQL["echo"]),
    "extract_fire_tv_stick": (q.extract_fire_tv_stick, extracts.EXTRACT_FAMILY_SQL["fire_tv_stick"]),
    "extract_fire_tv": (q.extract_fire_tv, extracts.EXTRACT_FAMILY_SQL["fire_tv"]),
    "extract_fire_tablets": (q.extract_fire_tablets, extracts.EXTRACT_FAMILY_SQL["fire_tablets"]),
    "extract_security_cameras": (q.extract_security_cameras, extracts.EXTRACT_FAMILY_SQL["security_cameras"]),
    "extract_tap": (q.extract_tap, extracts.EXTRACT_FAMILY_SQL["tap"]),
    "extract_kindle": (q.extract_kindle, extracts.EXTRACT_FAMILY_SQL["kindle"]),
    "extract_families": (q.extract_families, extracts.EXTRACT_FAMILIES_SQL),
    "extract_years": (q.extract_years, extracts.EXTRACT_YEARS_SQL),
    "sentiment_input_extracts": (q.sentiment_input_extracts, extracts.SENTIMENT_INPUT_EXTRACTS_SQL),
    "family_review_trend": (q.family_review_trend, extracts.FAMILY_REVIEW_TREND_SQL),
    "extract_brand": (q.extract_brand, extracts.EXTRACT_BRAND_SQL),
    "extract_brands_batch": (q.extract_brands_batch, extracts.EXTRACT_BRANDS_BATCH_SQL),
}


@pytest.fixture(scope="module")
def odd_duck(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, odd_duck, name):
    query, sql = CASES[name]
    got = as_multiset(query(spark, odd).collect())
    want = as_multiset(odd_duck.execute(sql).fetchall())
    assert got == want


@pytest.mark.parametrize("name", ["category_count", "top_5_loyal_reviewers_by_category", "extract_families"])
def test_matches_reference_sql_small(spark, name):
    folder = data_dir("sf0.001")
    query, sql = CASES[name]
    assert as_multiset(query(spark, folder).collect()) == as_multiset(duck(folder).execute(sql).fetchall())


def test_column_names_and_types(spark, odd):
    df = q.top_5_loyal_reviewers_by_category(spark, odd)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("reviewerID", "string"), ("reviewerName", "string"), ("brand", "string"),
        ("main_cat", "string"), ("count", "bigint"),
    ]
    df = q.sales_per_category_year_month(spark, odd)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("main_cat", "string"), ("reviewYear", "int"), ("reviewMonth", "int"), ("sales", "double"),
    ]
