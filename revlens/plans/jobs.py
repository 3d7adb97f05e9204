"""Batch jobs: read, transform and publish.

Each job reads its inputs from paths, runs the DataFrame plans of the other
modules and writes with the sinks of ``revlens.sources.writers``. No job
overwrites published output: an existing target is an error. The resumable
review clean is the exception by design; it rewrites only the year it is
redoing, through Spark's dynamic partition overwrite.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.plans import bursts, catalogue, etl, extracts, reports
from revlens.sources import storage, writers
from revlens.sources.readers import read_products, read_reviews
from revlens.sources.schemas import REVIEW_COLUMNS, REVIEW_SCHEMA, conform

REPORT_SUMMARY_SCHEMA = T.StructType(
    [T.StructField("report", T.StringType()), T.StructField("rows", T.LongType())]
)

# Years of the per-year review tables merged by the consolidation job.
REVIEW_YEARS = range(2000, 2019)


def years_to_merge(raw: DataFrame) -> list[int]:
    """``REVIEW_YEARS`` and every other year that the log has reviews of."""
    found = etl.clean_reviews(raw).select("reviewYear").where(F.col("reviewYear").isNotNull()).distinct().collect()
    return sorted({*REVIEW_YEARS, *(r.reviewYear for r in found)})


# ---------------------------------------------------------------- cleaning


def clean_products_job(raw: DataFrame, out: str, thousands: bool = False, rejects_out: str | None = None) -> None:
    """Write the curated catalogue (by category) and, optionally, the
    quarantine of dropped records beside it (a second scan that reads only the
    five raw columns the quarantine keeps)."""
    writers.write_products(etl.clean_products(raw, thousands=thousands), out)
    if rejects_out is not None:
        writers.write_extract(etl.product_rejects(raw), rejects_out)


def clean_reviews_job(raw: DataFrame, out: str, rejects_out: str | None = None) -> None:
    """Write the curated reviews of all years (by year and month; undated rows
    in the NULL partition) and, optionally, the date quarantine (a second
    scan that reads only the four raw columns the quarantine keeps)."""
    writers.write_reviews(etl.clean_reviews(raw), out)
    if rejects_out is not None:
        writers.write_extract(etl.review_rejects(raw), rejects_out)


def one_record_per_product_job(products: DataFrame, out: str) -> None:
    """Write the curated catalogue merged to one record per product, by category."""
    merged = catalogue.one_record_per_product(products)
    merged.hint("rebalance", "main_cat").write.mode("errorifexists").partitionBy("main_cat").parquet(out)


def trusted_ratings_job(reviews: DataFrame, out: str) -> DataFrame:
    """Set suspect reviews aside and rate every product with and without them:
    ``asin, reviews, suspect, mean_rating, trusted_rating``.

    Suspect reviews go to ``<out>/suspect``, each with its reasons, all others to
    the curated table ``<out>/reviews``. Existing tables are an error.
    """
    spark = reviews.sparkSession
    base = out.rstrip("/")
    for target in (f"{base}/suspect", f"{base}/reviews"):
        if storage.exists(spark, target):
            raise FileExistsError(target)
    staging = f"{base}/_staging-{uuid.uuid4().hex[:12]}"
    writers.write_extract(bursts.with_suspicions(reviews), staging)
    marked = spark.read.parquet(staging)
    writers.write_extract(marked.where(F.size("reasons") > 0), f"{base}/suspect")
    writers.write_reviews(marked.where(F.size("reasons") == 0), f"{base}/reviews")
    storage.remove_own(spark, staging)
    suspect = spark.read.schema(marked.schema).parquet(f"{base}/suspect").select("asin", "overall", F.lit(True).alias("suspect"))
    trusted = read_reviews(spark, f"{base}/reviews").select("asin", "overall", F.lit(False).alias("suspect"))
    return suspect.union(trusted).groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if("suspect").alias("suspect"),
        F.avg("overall").alias("mean_rating"),
        F.avg(F.when(~F.col("suspect"), F.col("overall"))).alias("trusted_rating"),
    )


def year_table_path(out: str, year: int) -> str:
    """Where the per-year job writes ``year``: a sibling table ``<out>_<year>``."""
    return f"{out.rstrip('/')}_{year}"


def clean_reviews_for_year_job(raw: DataFrame, out: str, year: int) -> str:
    """Write one review year to its own table and return its path."""
    path = year_table_path(out, year)
    writers.write_reviews(etl.clean_reviews_for_year(raw, year), path)
    return path


def year_tables_job(raw: DataFrame, out: str, years) -> list[str]:
    """Write the per-year tables of ``years`` in one scan of the raw log.

    Equal to running :func:`clean_reviews_for_year_job` once per year, but the
    log is read and cleaned once: one write partitioned by year and month into
    a private staging folder, then each ``reviewYear=<year>`` folder is moved
    into its own table ``<out>_<year>``. A year without rows gets an empty
    table. Existing year tables are an error.
    """
    spark = raw.sparkSession
    years = list(years)
    targets = [year_table_path(out, y) for y in years]
    for target in targets:
        if storage.exists(spark, target):
            raise FileExistsError(target)
    staging = f"{out.rstrip('/')}_staging-{uuid.uuid4().hex[:12]}"
    cleaned = etl.clean_reviews(raw).where(F.col("reviewYear").isin(years))
    writers.write_reviews(cleaned, staging)
    present = set(storage.list_names(spark, staging))
    for year, target in zip(years, targets):
        folder = f"reviewYear={year}"
        if folder in present:
            storage.mkdirs(spark, target)
            storage.rename(spark, f"{staging}/{folder}", f"{target}/{folder}")
        else:
            spark.createDataFrame([], etl.clean_reviews(raw).schema).write.mode("errorifexists").parquet(target)
    storage.remove_own(spark, staging)
    return targets


def consolidate_reviews(spark: SparkSession, year_tables: list[str], out: str) -> None:
    """Merge per-year review tables into one table partitioned by year and
    month. Columns are matched by name; inputs are read, never moved or
    deleted; every row is kept with its multiplicity."""
    if not year_tables:
        raise ValueError("no year tables to consolidate")
    merged = None
    for path in year_tables:
        table = read_reviews(spark, path)
        merged = table if merged is None else merged.unionByName(table, allowMissingColumns=True)
    writers.write_reviews(merged.select(REVIEW_COLUMNS), out)


def resume_review_etl(raw: DataFrame, out: str, concurrent_years: int = 4) -> str:
    """Clean the review log one review year at a time, restartably.

    The table goes to ``<out>/table``; each finished year (and the undated
    rows) is recorded under ``<out>/_progress``. A restart with the same
    arguments skips recorded years and redoes an unfinished one. The log is read
    once, into a staging table partitioned by year; a year's write
    replaces exactly that year's partitions (dynamic partition overwrite), so
    rows of an interrupted attempt are neither kept nor doubled.

    Years are independent units of work, so up to ``concurrent_years`` of
    them run as concurrent Spark jobs; each job stages its files in its own
    folder and swaps in only its own year's partitions. Returns the table path.
    """
    spark = raw.sparkSession
    table = f"{out.rstrip('/')}/table"
    progress = f"{out.rstrip('/')}/_progress"
    recorded = [n for n in storage.list_names(spark, progress) if storage.exists(spark, f"{progress}/{n}/_SUCCESS")]
    unit = F.coalesce(F.col("reviewYear").cast("string"), F.lit("undated"))
    staging = f"{out.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    writers.write_reviews(etl.clean_reviews(raw).where(~unit.isin(recorded)), staging)
    folders = [n.partition("=")[2] for n in storage.list_names(spark, staging) if n.startswith("reviewYear=")]
    years = [int(name) if name.isdigit() else None for name in sorted(folders)]

    def run_year(year):
        marker = f"{progress}/{'undated' if year is None else year}"
        part = read_reviews(spark, staging).where(
            F.col("reviewYear").isNull() if year is None else F.col("reviewYear") == year
        )
        (
            part.hint("rebalance", "reviewYear", "reviewMonth")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("reviewYear", "reviewMonth")
            .parquet(table)
        )
        spark.createDataFrame([(year,)], "reviewYear int").write.mode("overwrite").json(marker)

    with ThreadPoolExecutor(max_workers=max(1, concurrent_years)) as pool:
        for done in [pool.submit(run_year, year) for year in years]:
            done.result()
    storage.remove_own(spark, staging)
    return table


# ---------------------------------------------------------------- reports


def publish_reports(reviews: DataFrame, products: DataFrame, out: str, concurrent_reports: int = 4) -> DataFrame:
    """Publish the nine reports as ``<out>/<name>.json`` (JSON Lines, one file
    each, in each report's presentation order) and return ``(report, rows)``.

    Each report reads only the few curated columns it needs and aggregates
    them before any join, so nothing is worth caching between them; they are
    independent jobs and up to ``concurrent_reports`` run at once, each in its
    own staging folder. Existing report files are an error; other paths under
    ``out`` are left alone.
    """
    spark = reviews.sparkSession
    built = reports.all_reports(reviews, products)
    for name in built:
        if storage.exists(spark, f"{out.rstrip('/')}/{name}.json"):
            raise FileExistsError(f"{out}/{name}.json")

    def publish(name: str) -> tuple[str, int]:
        df = built[name]
        target = writers.publish_single_json(df, out, name, order=reports.report_order(name))
        return name, spark.read.schema(df.schema).json(target).count()

    with ThreadPoolExecutor(max_workers=max(1, concurrent_reports)) as pool:
        counts = [f.result() for f in [pool.submit(publish, name) for name in built]]
    return spark.createDataFrame(counts, REPORT_SUMMARY_SCHEMA)


def all_reports_pipeline(spark: SparkSession, raw_products: DataFrame, raw_reviews: DataFrame, out: str) -> DataFrame:
    """Clean both raw tables into ``<out>/products`` and ``<out>/reviews``, then
    publish the reports from the stored tables into ``<out>/reports``."""
    base = out.rstrip("/")
    clean_products_job(raw_products, f"{base}/products")
    clean_reviews_job(raw_reviews, f"{base}/reviews")
    return publish_reports(
        read_reviews(spark, f"{base}/reviews"), read_products(spark, f"{base}/products"), f"{base}/reports"
    )


def update_reports(spark: SparkSession, delivery: DataFrame, out: str) -> DataFrame:
    """Take in a new delivery of raw reviews: ``report, rows, added, removed``.

    ``out`` is what :func:`all_reports_pipeline` wrote. The delivery is cleaned
    and added to the stored reviews, which leaves the files of all other months
    alone. The reports are then built anew and take the place of the old ones,
    which move to ``<out>/reports_before-<id>``. ``added`` and ``removed`` count
    the rows that a report has now but didn't have before, and the reverse.

    The delivery is committed before the reports are built. If a run stops after
    that, :func:`refresh_reports` ends it; taking the delivery in again would double it.
    """
    cleaned = conform(etl.clean_reviews(delivery), REVIEW_SCHEMA).hint("rebalance", "reviewYear", "reviewMonth")
    cleaned.write.mode("append").partitionBy("reviewYear", "reviewMonth").parquet(f"{out.rstrip('/')}/reviews")
    return refresh_reports(spark, out)


def refresh_reports(spark: SparkSession, out: str) -> DataFrame:
    """Replace the reports of ``out`` by those of its stored tables, see :func:`update_reports`."""
    base, version = out.rstrip("/"), uuid.uuid4().hex[:12]
    reviews, products = read_reviews(spark, f"{base}/reviews"), read_products(spark, f"{base}/products")
    new, old = f"{base}/reports_new-{version}", f"{base}/reports_before-{version}"
    rows = {r.report: r.rows for r in publish_reports(reviews, products, new).collect()}
    storage.rename(spark, f"{base}/reports", old)
    storage.rename(spark, new, f"{base}/reports")

    def stored(folder: str, name: str, schema: T.StructType) -> DataFrame:
        """Rows of a report, with amounts in whole cents."""
        df = spark.read.schema(schema).json(f"{folder}/{name}.json")
        return df.select([F.round(f.name, 2).alias(f.name) if f.dataType == T.DoubleType() else F.col(f.name) for f in schema])

    changes = []
    for name, df in reports.all_reports(reviews, products).items():
        before, after = stored(old, name, df.schema), stored(f"{base}/reports", name, df.schema)
        changes.append((name, rows[name], after.exceptAll(before).count(), before.exceptAll(after).count()))
    return spark.createDataFrame(changes, "report string, rows bigint, added bigint, removed bigint")


def raw_to_reports(
    spark: SparkSession, raw_products: DataFrame, raw_reviews: DataFrame, rules: DataFrame, out: str
) -> DataFrame:
    """Everything that is published, from the raw dumps: ``kind, output, rows``.

    :func:`all_reports_pipeline` writes the curated tables and the reports; the
    family extracts then come from the stored tables, too, and go to
    ``<out>/extracts``. A row per table, report and extract tells how many rows
    were stored. Existing outputs are an error.
    """
    base = out.rstrip("/")
    published = all_reports_pipeline(spark, raw_products, raw_reviews, base).collect()
    products, reviews = read_products(spark, f"{base}/products"), read_reviews(spark, f"{base}/reviews")
    written = family_extracts_job(reviews, products, rules, f"{base}/extracts")
    outputs = [("table", "products", products.count()), ("table", "reviews", reviews.count())]
    outputs += [("report", r.report, r.rows) for r in published]
    outputs += [("extract", family, spark.read.parquet(path).count()) for family, path in written.items()]
    return spark.createDataFrame(outputs, "kind string, output string, rows bigint")


# ---------------------------------------------------------------- extracts


def _write_split(df: DataFrame, split_col: str, names: list[str], out: str) -> dict[str, str]:
    """Write ``df`` once, partitioned by ``split_col``, then move each value's
    folder to ``<out>/<value>`` (an unpartitioned Parquet folder without the
    split column). Values in ``names`` without rows get an empty folder; they
    must be all values that ``df`` has, and usable as folder names."""
    spark = df.sparkSession
    base = out.rstrip("/")
    unusable = [name for name in names if not name or "/" in name or name in (".", "..")]
    if unusable:
        raise ValueError(f"no folder can have these names: {unusable}")
    for name in names:
        if storage.exists(spark, f"{base}/{name}"):
            raise FileExistsError(f"{base}/{name}")
    staging = f"{base}/_staging-{uuid.uuid4().hex[:12]}"
    # Staged folders are numbered, since Spark escapes some characters of a partition value.
    number = F.array_position(F.array(*map(F.lit, names)), F.col(split_col)) if names else F.lit(None)
    numbered = df.withColumn(split_col, number.cast("int"))
    numbered.hint("rebalance", split_col).write.mode("errorifexists").partitionBy(split_col).parquet(staging)
    written = {}
    present = {name for name in storage.list_names(spark, staging) if "=" in name}
    unknown = present - {f"{split_col}={i}" for i in range(1, len(names) + 1)}
    if unknown:
        raise RuntimeError(f"{staging} holds rows of other values than {names}")
    for i, name in enumerate(names, 1):
        folder = f"{split_col}={i}"
        target = f"{base}/{name}"
        if folder in present:
            storage.rename(spark, f"{staging}/{folder}", target)
        else:
            spark.createDataFrame([], df.drop(split_col).schema).write.mode("errorifexists").parquet(target)
        written[name] = target
    storage.remove_own(spark, staging)
    return written


def family_extracts_job(reviews: DataFrame, products: DataFrame, rules: DataFrame, out: str,
                        years: tuple[int, int] | None = None) -> dict[str, str]:
    """Write every family's reviews (review columns only) to ``<out>/<family>``
    in one scan of the reviews; ``years`` cuts them to a year range first."""
    rows = extracts.extract_families(reviews, products, rules)
    if years is not None:
        rows = extracts.extract_years(rows, *years)
    # The family names of the rule table: a handful of configuration values.
    names = sorted(r[0] for r in rules.select("family").distinct().collect())
    return _write_split(rows, "family", names, out)


def family_extract_job(reviews: DataFrame, products: DataFrame, family: str, out: str) -> str:
    """Write the reviews of one built-in device family to ``<out>/<family>``; returns that path."""
    path = f"{out.rstrip('/')}/{family}"
    writers.write_extract(extracts.extract_family(reviews, products, family), path)
    return path


def extract_years_job(spark: SparkSession, extract_path: str, out: str,
                      first: int = extracts.SENTIMENT_YEARS[0], last: int = extracts.SENTIMENT_YEARS[1]) -> None:
    """Cut a written extract folder to the review years ``first``..``last``
    (undated rows drop out, repeats stay) and write it as unpartitioned
    Parquet; an existing target is an error."""
    writers.write_extract(extracts.extract_years(spark.read.parquet(extract_path), first, last), out)


def brand_extract_job(reviews: DataFrame, products: DataFrame, category: str, brand: str, out: str) -> None:
    """Write one brand extract as unpartitioned Parquet."""
    writers.write_extract(extracts.extract_brand(reviews, products, category, brand), out)


def brand_extracts_batch_job(reviews: DataFrame, products: DataFrame, out: str, min_reviews: int = 1000) -> None:
    """Write every qualifying (category, brand) extract in one pass, one folder
    per pair: ``<out>/category=<main_cat>/brand=<brand>`` (values escaped by
    Spark). Each folder is an unpartitioned Parquet folder holding the full
    rows, category and brand columns included."""
    rows = extracts.extract_brands_batch(reviews, products, min_reviews)
    keyed = rows.withColumn("category", F.col("main_cat")).withColumn("brand_folder", F.col("brand"))
    (
        keyed.hint("rebalance", "category", "brand_folder")
        .write.mode("errorifexists")
        .partitionBy("category", "brand_folder")
        .parquet(out)
    )
