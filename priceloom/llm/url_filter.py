"""Allow and block lists for URLs, in DataFrame operations only.

A URL is expanded into the expressions, a host suffix and a path prefix, that a rule could name. They are equi-joined
with the rules on four bytes of their SHA-256 digests, which turns suffix and prefix matching into a join on one
integer for any number of rules. Hits are then confirmed on the full digest, and the longest confirmed rule decides.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode,
    left,
    lit,
    max_by,
    regexp_extract,
    right,
    sha2,
    size,
    split,
    startswith,
    struct,
    substring,
    transform,
    translate,
    unhex,
)

from priceloom.llm.tables import quoted
from priceloom.sources.scratch import stage

PREFIX_BYTES = 4
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
URL_PARTS = "://([^/?#]*+)([^?#]*+)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), URL_PARTS, 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return regexp_extract(coalesce(url, lit("")), URL_PARTS, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the deciding ``rule`` and the ``verdict`` to each row with a ``url`` column.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule fits its host and all subdomains if the
    URL's path starts with the rule's. The longest rule wins, then one that blocks, then that with the longer host.
    Where none fits, ``rule`` is null and the verdict is ``default``.

    A null URL, like one without ``://``, has an empty host and path and fits no rule. A rule without a path fits every
    path; one without a host or verdict is ignored. Repeated rows and rules change nothing, the new columns replace any
    of the same names, and either table may be empty.
    """
    rules = rules.where("host != '' and verdict is not null").select(
        "verdict",
        _lower_ascii(col("host")).alias("suffix"),
        coalesce("path", lit("")).alias("prefix"),
    )
    rules = stage(_with_digest(rules))
    # Only expressions shaped like some rule are formed, so a URL of any length gives a bounded number of them.
    depths, lengths, endings = rules.agg(
        collect_set(size(split("suffix", r"\."))),
        collect_set(F.length("prefix")),
        collect_set(right("prefix", lit(1))),
    ).first()
    parsed = pages.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    suffixes = transform(
        lit(depths).cast("array<int>"), lambda depth: _host_suffix(col("host"), depth)
    )
    prefixes = transform(
        lit(sorted(lengths)).cast("array<int>"), lambda length: left("path", length)
    )
    prefixes = array_distinct(
        F.filter(prefixes, lambda prefix: right(prefix, lit(1)).isin(endings))
    )

    # URLs with the same host and longest such prefix share their verdict, so a busy site is expanded only once.
    row = struct(*map(quoted, parsed.columns))
    keyed = parsed.select(row.alias("row"), "host", array_max(prefixes).alias("path"))
    sites = keyed.select("host", "path").dropna().distinct()
    expressions = sites.withColumn("suffix", explode(array_distinct(suffixes)))
    expressions = expressions.withColumn("prefix", explode(prefixes))
    probes = _with_digest(expressions).select(
        "host", "path", "short_hash", col("digest").alias("probe")
    )
    # Unlike an equality, this form of the check stays out of the join key.
    hits = probes.join(rules, "short_hash").where(startswith("digest", "probe"))
    rule = concat("suffix", "prefix")
    precedence = struct(F.length(rule), col("verdict") == "block", F.length("suffix"))
    winner = max_by(struct(rule.alias("rule"), "verdict"), precedence)
    decisions = hits.groupBy("host", "path").agg(winner.alias("won"))

    added = {"rule": col("won.rule"), "verdict": coalesce("won.verdict", lit(default))}
    kept = {
        name: col("row").getField(name)
        for name in parsed.columns
        if name.lower() not in added
    }
    judged = keyed.fillna("?", "path").join(stage(decisions), ["host", "path"], "left")
    return judged.select(
        *(column.alias(name) for name, column in (kept | added).items())
    )


def _with_digest(expressions: DataFrame) -> DataFrame:
    """Add the ``digest`` of ``suffix`` and ``prefix`` and its ``short_hash``. Neither part of a URL holds a ``?``."""
    digested = expressions.withColumn(
        "digest", unhex(sha2(concat_ws("?", "suffix", "prefix"), 256))
    )
    return digested.withColumn(
        "short_hash",
        conv(F.hex(substring("digest", 1, PREFIX_BYTES)), 16, 10).cast("long"),
    )


def _host_suffix(host: Column, count: Column) -> Column:
    return call_function("substring_index", host, lit("."), -count)


def _lower_ascii(text: Column) -> Column:
    return translate(text, UPPER_CASE, UPPER_CASE.lower())
