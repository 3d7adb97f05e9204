"""One record per product, and the catalogue's category tree and sales ranks next to what was reviewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.joins import join_few, skew_join
from revlens.operators.ranking import centred_ranks
from revlens.plans.etl import CLEAN_TABLES_SQL

# A sales rank, such as "805,182 in Books (": a number, and the category up to the first " (".
SALES_RANK_PATTERN = r"(?s)^([0-9](?:[0-9,]*[0-9])?) in (?! \()(.+?) \("


def tidy(text: Column) -> Column:
    """``text`` with single blanks for white space and none at the ends; NULL for nothing else."""
    return F.nullif(F.trim(F.regexp_replace(text, "[ \\t\\n\\r]+", " ")), F.lit(""))


def one_record_per_product(products: DataFrame) -> DataFrame:
    """Curated records merged by product: ``asin, title, brand, main_cat, price, records``.

    Texts are tidied first. Brands that differ only in case take the spelling
    that most products have. Then each column is, on its own, the value that most
    of the product's records have; NULL and the price 0.0, which stands for none,
    don't count, and ties go to the smallest. ``records`` tells how many there were.
    """
    tidied = products.select(
        "asin", *[tidy(F.col(c)).alias(c) for c in ("title", "brand", "main_cat")], F.nullif("price", F.lit(0.0)).alias("price")
    ).withColumn("lower_brand", F.lower("brand"))
    spellings = tidied.where("brand is not null").select("lower_brand", "brand", "asin").distinct().groupBy("lower_brand", "brand").count()
    chosen = spellings.groupBy("lower_brand").agg(F.min(F.struct(-F.col("count"), "brand")).alias("best")).select("lower_brand", F.col("best.brand").alias("brand"))
    branded = join_few(tidied.where("brand is not null").drop("brand"), chosen, "lower_brand")
    merged = branded.unionByName(tidied.where("brand is null")).groupBy("asin")
    return merged.agg(*[F.mode(c, True).alias(c) for c in ("title", "brand", "main_cat", "price")], F.count(F.lit(1)).alias("records"))


def category_tree_totals(raw_reviews: DataFrame, product_meta: DataFrame) -> DataFrame:
    """Products, reviews and mean rating of every node of the category tree: ``level, path, products, reviews, mean_rating``.

    A product is at every node along the category list of any of its records,
    from the whole catalogue (level 0, path ``''``) to the full list; a list ends
    before its first NULL. It counts once per node, and so do its reviews.
    Reviews are added up per product before they meet the tree.
    """
    entries = F.transform("category", lambda c: F.replace(c, F.lit("&amp;"), F.lit("&")))
    first_null = F.array_position(F.transform(entries, lambda c: c.isNull()), True)
    known = F.coalesce(F.when(first_null > 0, F.slice(entries, 1, (first_null - 1).cast("int"))).otherwise(entries), F.array())
    nodes = F.transform(
        F.sequence(F.lit(0), F.size("known")),
        lambda level: F.struct(level.alias("level"), F.array_join(F.slice("known", F.lit(1), level), " > ").alias("path")),
    )
    places = product_meta.select("asin", known.alias("known")).distinct().select("asin", F.inline(nodes)).distinct()
    per_product = raw_reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("overall").alias("rated"), F.sum(F.col("overall").cast("decimal(28,6)")).alias("stars")
    )
    return (
        places.join(per_product, "asin", "left")
        .groupBy("level", "path")
        .agg(
            F.count("asin").alias("products"),
            F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"),
            F.try_divide(F.sum("stars").cast("double"), F.sum("rated")).alias("mean_rating"),
        )
    )


def sales_proxy_check(raw_reviews: DataFrame, product_meta: DataFrame) -> DataFrame:
    """How well review counts follow sales ranks in every category: ``category, products, correlation``.

    ``correlation`` is Spearman's, equal values sharing their mean rank; NULL if
    all ranks or all counts are equal. Good sellers have small rank numbers, so
    a negative value says that they get more reviews. Exact copies of a record
    count once. Ranks are added up as whole numbers, so no category is too
    large for an exact result.
    """
    number = F.replace(F.regexp_extract("rank", SALES_RANK_PATTERN, 1), F.lit(",")).try_cast("decimal(38,0)")
    category = F.replace(F.regexp_extract("rank", SALES_RANK_PATTERN, 2), F.lit("&amp;"), F.lit("&"))
    points = product_meta.select("asin", category.alias("category"), number.alias("number")).where("number is not null").distinct()
    counts = raw_reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("reviews"))
    counted = points.join(counts, "asin", "left").select("category", "number", F.coalesce("reviews", F.lit(0)).alias("reviews"))
    # Equal pairs go on as one row with their number.
    pairs = counted.groupBy("category", "number", "reviews").agg(F.count(F.lit(1)).alias("points")).checkpoint()
    for value, name in (("number", "x"), ("reviews", "y")):
        ranks = centred_ranks(pairs, "category", value, "points").withColumnRenamed("place", name)
        pairs = skew_join(pairs, ranks, ["category", value])

    def total(product):
        return F.sum(F.col("points").cast("decimal(12,0)") * product).cast("double")

    x, y = F.col("x").cast("decimal(12,0)"), F.col("y").cast("decimal(12,0)")
    spread = F.sqrt(total(x * x)) * F.sqrt(total(y * y))
    return pairs.groupBy("category").agg(F.sum("points").alias("products"), F.try_divide(total(x * y), spread).alias("correlation"))


ONE_RECORD_PER_PRODUCT_SQL = CLEAN_TABLES_SQL + r"""
, tidied AS (
  SELECT asin, nullif(trim(regexp_replace(title, '[ \t\n\r]+', ' ', 'g')), '') AS title,
         nullif(trim(regexp_replace(brand, '[ \t\n\r]+', ' ', 'g')), '') AS brand,
         nullif(trim(regexp_replace(main_cat, '[ \t\n\r]+', ' ', 'g')), '') AS main_cat, nullif(price, 0) AS price
  FROM clean_products
),
spelled AS (
  SELECT lower(brand) AS lower_brand, brand, row_number() OVER (PARTITION BY lower(brand) ORDER BY count(DISTINCT asin) DESC, brand) AS place
  FROM tidied WHERE brand IS NOT NULL GROUP BY brand
),
branded AS (
  SELECT asin, title, s.brand, main_cat, price FROM tidied t LEFT JOIN spelled s ON lower(t.brand) = s.lower_brand AND s.place = 1
)
SELECT a.asin,
       (SELECT title FROM branded b WHERE b.asin = a.asin AND title IS NOT NULL GROUP BY title ORDER BY count(*) DESC, title LIMIT 1) AS title,
       (SELECT brand FROM branded b WHERE b.asin = a.asin AND brand IS NOT NULL GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 1) AS brand,
       (SELECT main_cat FROM branded b WHERE b.asin = a.asin AND main_cat IS NOT NULL GROUP BY main_cat ORDER BY count(*) DESC, main_cat LIMIT 1) AS main_cat,
       (SELECT price FROM branded b WHERE b.asin = a.asin AND price IS NOT NULL GROUP BY price ORDER BY count(*) DESC, price LIMIT 1) AS price,
       records
FROM (SELECT asin, count(*) AS records FROM branded GROUP BY asin) a
"""

CATEGORY_TREE_TOTALS_SQL = """
WITH places AS (
  SELECT DISTINCT asin, level, array_to_string(known[1:level], ' > ') AS path
  FROM (SELECT asin, known, unnest(range(0, len(known) + 1)) AS level
        FROM (SELECT asin, coalesce(list_transform(
                CASE WHEN list_contains(list_transform(category, lambda c: c IS NULL), true)
                     THEN category[1:list_position(list_transform(category, lambda c: c IS NULL), true) - 1]
                     ELSE category END, lambda c: replace(c, '&amp;', '&')), []) AS known
              FROM product_meta))
)
SELECT CAST(level AS INTEGER) AS level, path, count(DISTINCT p.asin) AS products, count(r.asin) AS reviews,
       CAST(sum(CAST(overall AS DECIMAL(28, 6))) AS DOUBLE) / count(overall) AS mean_rating
FROM places p LEFT JOIN review_log r ON p.asin = r.asin GROUP BY ALL
"""

SALES_PROXY_CHECK_SQL = r"""
WITH points AS (
  SELECT DISTINCT asin, replace(split_part(rest, ' (', 1), '&amp;', '&') AS category, CAST(replace(number, ',', '') AS HUGEINT) AS number
  FROM (SELECT asin, regexp_extract(rank, '^([0-9]([0-9,]*[0-9])?) in ', 1) AS number,
               substr(rank, length(regexp_extract(rank, '^[0-9]([0-9,]*[0-9])? in ')) + 1) AS rest
        FROM product_meta)
  WHERE number != '' AND contains(rest, ' (') AND split_part(rest, ' (', 1) != ''
),
ranked AS (
  SELECT category,
         rank() OVER (PARTITION BY category ORDER BY number) + (count(*) OVER (PARTITION BY category, number) - 1) / 2 AS x,
         rank() OVER (PARTITION BY category ORDER BY reviews) + (count(*) OVER (PARTITION BY category, reviews) - 1) / 2 AS y
  FROM (SELECT p.category, p.number, count(r.asin) AS reviews
        FROM points p LEFT JOIN review_log r ON p.asin = r.asin GROUP BY p.asin, p.category, p.number)
)
SELECT category, count(*) AS products,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM ranked GROUP BY category
"""
