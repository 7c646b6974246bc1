"""Store and product master data, deduplicated so that joins do not fan out fact rows."""

from pyspark.sql import DataFrame

from shelfgap.functions.columns import all_not_null
from shelfgap.operators.joins import lookup
from shelfgap.operators.ranking import deduplicate_by_key


def get_store_details(stores: DataFrame) -> DataFrame:
    """Return the name, zone and state per `store`. For duplicate store codes, keep the name that sorts first."""
    return deduplicate_by_key(stores, "st_cd", by="st_nm").selectExpr(
        "st_cd AS store",
        "st_nm AS store_name",
        "st_zone AS store_zone",
        "st_state AS store_state",
    )


def get_article_details(products: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns per article. The master has one row per size, so keep the lowest `article_number`."""
    variants = products.select("gen_art_number", "article_number", *columns)
    return deduplicate_by_key(variants, "gen_art_number", by="article_number").drop(
        "article_number"
    )


def enrich_sales_with_size(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add `maj_cat` and `sz` to sales, with one output row per distinct non-null pair for the variant."""
    sizes = products.select("article_number", "maj_cat", "sz").where(
        all_not_null("maj_cat", "sz")
    )
    return lookup(sales, sizes.distinct(), "article_number", "inner")
