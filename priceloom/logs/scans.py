"""Regex-based secret scanning and pattern counting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    struct,
    when,
)

from priceloom.functions.text import SPACE
from priceloom.operators.joins import join_aggregate

# Secret type -> (prefilter, regex). The prefilter is a substring of every match, which lets most documents skip the
# regex. The first capture group is the secret.
SECRET_PATTERNS = {
    "assigned_secret": (
        '"',
        f'(?i:token|secret|password|api_key) *+[=:] *+"([^{SPACE}"]{{16,}}+)"',
    ),
    "cloud_access_key": ("AKIA", "(?<![A-Za-z0-9])(AKIA[A-Z0-9]{16})(?![A-Za-z0-9])"),
    "url_password": ("://", f"://[^{SPACE}:/@]++:([^{SPACE}:/@]++)@"),
    "private_key": ("PRIVATE KEY", "(-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----)"),
}
PLACEHOLDER_PATTERN = "(?i)example|changeme|xxxx"


def find_secrets(documents: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Find credentials in each document's ``text`` and count their occurrences, excluding placeholders."""
    text = col("text")
    matches_by_type = (
        struct(
            lit(secret_type).alias("secret_type"),
            when(
                text.contains(prefilter), regexp_extract_all(text, lit(pattern), 1)
            ).alias("found"),
        )
        for secret_type, (prefilter, pattern) in SECRET_PATTERNS.items()
    )
    return (
        documents.select(*keys, inline(array(*matches_by_type)))
        .select(*keys, "secret_type", explode("found").alias("value"))
        .where(~col("value").rlike(PLACEHOLDER_PATTERN))
        .groupBy(*keys, "secret_type", "value")
        .agg(count("*").alias("occurrences"))
    )


def find_secrets_in_history(versions: DataFrame) -> DataFrame:
    """Scan ``text`` by ``repo_id``, ``path`` and ``version``, returning the first and last version with each credential.

    If ``is_current`` is false, the credential was removed or its file deleted, but it is still exposed in the history.
    """
    file_key = ["repo_id", "path"]
    version_ranges = (
        find_secrets(versions, [*file_key, "version"])
        .groupBy(*file_key, "secret_type", "value")
        .agg(
            F.min("version").alias("first_version"),
            F.max("version").alias("last_version"),
        )
    )
    latest = versions.groupBy(*file_key).agg(F.max("version").alias("newest"))
    is_current = col("last_version") == col("newest")
    return join_aggregate(version_ranges, latest, file_key).select(
        *version_ranges.columns, is_current.alias("is_current")
    )


def count_matches_by_extension(lines: DataFrame, pattern: str) -> DataFrame:
    """Count files, lines and regex matches by file extension."""
    file_counts = (
        lines.select("file_name", regexp_count("line", lit(pattern)).alias("hits"))
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            F.sum("hits").alias("match_count"),
            count_if(col("hits") > 0).alias("matching_lines"),
        )
    )
    return file_counts.groupBy(
        regexp_extract("file_name", r"\.([^.]*)\z", 1).alias("extension")
    ).agg(
        count("*").alias("file_count"),
        *(F.sum(name).alias(name) for name in file_counts.columns[1:]),
    )
