"""Build the typed core table and the price mart from validated records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from priceloom.feed.staging import QUARANTINE_COLUMNS
from priceloom.feed.store import FeedStore, is_in_days, require_lines_for_days
from priceloom.feed.validation import check_contract, parse_lines
from priceloom.functions.money import rounded_mean
from priceloom.operators.joins import union_all
from priceloom.operators.ranking import latest_per_key
from priceloom.sources.scratch import stage

NATURAL_KEY = ["source_site", "product_url", "scraped_at"]
CORE_COLUMNS = [
    *NATURAL_KEY,
    "dt",
    "title",
    "category",
    "price",
    "currency",
    "in_stock",
    "seller_rating",
]


def select_valid_records(checked_df: DataFrame) -> DataFrame:
    return checked_df.where(col("failed_rules") == "").select(*CORE_COLUMNS, "line_no")


def with_quarantine_reason(checked_df: DataFrame) -> DataFrame:
    """Add the quarantine ``stage`` and ``reason`` columns. Both are null for valid records."""
    failed_rules = col("failed_rules")
    return checked_df.withColumns(
        {
            "stage": when(failed_rules.isNull(), "ingest").when(
                failed_rules != "", "contract"
            ),
            "reason": when(failed_rules.isNull(), "malformed").when(
                failed_rules != "", failed_rules
            ),
        }
    )


def enforce_contract(store: FeedStore, lines: DataFrame, days: Sequence[date]) -> None:
    """Write the records that meet the contract to ``accepted`` and the others to ``contract_quarantine``."""
    checked_df = stage(check_contract(parse_lines(require_lines_for_days(lines, days))))
    invalid_df = with_quarantine_reason(checked_df).where(col("stage") == "contract")
    store.replace_days(
        days,
        accepted=select_valid_records(checked_df),
        contract_quarantine=invalid_df.select(*QUARANTINE_COLUMNS, "price"),
    )


def read_validation_results(store: FeedStore) -> DataFrame:
    """Return the normalized price and failed contract rules for each stored record."""
    return union_all(
        [store.read("accepted"), store.read("contract_quarantine")]
    ).select(
        "dt",
        "line_no",
        "price",
        coalesce("reason", lit("")).alias("failed_rules"),
        col("reason").isNull().alias("passed"),
    )


def upsert_core(store: FeedStore, records: DataFrame, days: Sequence[date]) -> None:
    """Upsert valid records for ``days`` into ``core``, keeping the last line of the latest load for each key.

    The timestamp in a natural key falls on its feed day, so only the partitions for ``days`` are read and rewritten.
    """
    incoming_df = records.where(is_in_days(days))
    # Existing rows have a null line number, so incoming rows always take precedence.
    combined_df = (
        union_all([incoming_df, store.read("core", days)])
        if store.table("core").exists()
        else incoming_df
    )
    store.replace_days(
        days, core=latest_per_key(combined_df, NATURAL_KEY, ["line_no"]).drop("line_no")
    )


def category_prices(core_df: DataFrame) -> DataFrame:
    """Build the price mart. Only fields from the original schema are used, so it works across schema changes."""
    return core_df.groupBy("dt", "category", "currency").agg(
        count("*").alias("n_records"),
        rounded_mean("price", 12, 2).alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
