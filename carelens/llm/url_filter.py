"""Point-in-time URL filtering against the blocklist in effect when each page was fetched.

Domain ownership changes, so applying the current list to an old crawl gives both false positives and false negatives.
Timestamped list entries are converted to validity intervals, and each capture is joined to the intervals that contain
its fetch time. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    isnull,
    lead,
    least,
    lit,
    lower,
    regexp_extract,
    replace,
    rtrim,
    size,
    split,
    struct,
    substring_index,
    try_url_decode,
    when,
)

from carelens.llm.corpus import unpack_row, pack_row
from carelens.operators.asof import asof_join_max
from carelens.operators.joins import join_dimension, skew_join
from carelens.operators.rows import latest_per_key
from carelens.sources.storage import materialize, staged

# In ascending order of precedence among entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

_URL = r"^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+:(?=//))?+(?://)?+(?:[^/?#]*@)?+(\[[^\]/]*+\]|[^:/?#\s]*+)[^/?#]*+([^?#]*+)"
_RULE_COLUMNS = ("pattern", "action", "category", "valid_from", "valid_to")


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host without user info, port or leading and trailing dots, or an empty string if absent."""
    return btrim(lower(regexp_extract(url, _URL, 1)), lit("."))


def _split_url(url_col: str) -> list[Column]:
    """Split a URL into host `labels` and decoded path `segments`. An IP address is a single label."""
    host = extract_host(url_col)
    path = rtrim(regexp_extract(url_col, _URL, 2))
    labels = when(host.rlike(r"^[0-9.]+$"), array(host)).otherwise(
        array_remove(split(host, r"\."), "")
    )
    decoded_path = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    return [
        labels.alias("labels"),
        array_remove(split(decoded_path, "/"), "").alias("segments"),
    ]


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to `pattern`, `action`, `category`, `valid_from` and `valid_to` (exclusive, or null).

    An entry has a `pattern` (a domain with an optional path), an `action` from `ACTIONS`, a `category`, `listed_at` and
    `expires_at`. It is valid until it expires or is superseded by the next entry for its pattern. Entries missing a
    host, a known action or a listing time are dropped, and the rest are deduplicated.
    """
    parsed = entries.select(
        *_split_url("pattern"),
        lower("action").alias("action"),
        "category",
        col("listed_at").cast("timestamp").alias("valid_from"),
        col("expires_at").cast("timestamp").alias("expires_at"),
    )
    valid = parsed.filter(
        (size("labels") > 0)
        & col("action").isin(*ACTIONS)
        & col("valid_from").isNotNull()
    )
    changes = valid.withColumns(
        {
            "pattern": _build_pattern(col("labels"), col("segments")),
            "labels": size("labels"),
            "segments": size("segments"),
        }
    )
    precedence = [
        array_position(lit(list(ACTIONS)), col("action")),
        isnull("expires_at"),
        "expires_at",
        "category",
    ]
    changes = latest_per_key(changes, ["pattern", "valid_from"], precedence)

    superseded_at = lead("valid_from").over(
        Window.partitionBy("pattern").orderBy("valid_from")
    )
    intervals = changes.withColumn("valid_to", least(superseded_at, "expires_at"))
    is_nonempty = col("valid_to").isNull() | (col("valid_to") > col("valid_from"))
    return intervals.filter(is_nonempty & (col("action") != "remove")).select(
        *_RULE_COLUMNS, "labels", "segments"
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `is_blocked` and the matched rule's `pattern`, `action`, `category`, `valid_from` and `valid_to`.

    A capture has a `url` and `fetched_at`. A pattern also matches its subdomains and subpaths. Among active rules, the
    longest domain takes precedence, then the longest path. Captures with no match, or with a null URL or timestamp,
    are not blocked. Duplicate rows are preserved, and empty tables block nothing.

    URLs and patterns may be of any length. A URL is looked up only at the path depths listed for its domain.
    """
    fetched_at = col("fetched_at").cast("timestamp").alias("fetched_at")
    matched_rules = _match_active_rules(
        captures.select("url", fetched_at).dropna().distinct(), entries
    )
    joined = skew_join(
        captures.select("url", fetched_at, pack_row()),
        matched_rules,
        ["url", "fetched_at"],
    )
    return unpack_row(
        joined,
        is_blocked=col("action").eqNullSafe("block"),
        **{name: col(name) for name in _RULE_COLUMNS},
    )


def _match_listed_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each capture to every listed pattern that matches its URL, regardless of validity interval."""
    label_counts = lit(sorted(intervals.agg(collect_set("labels")).first()[0]) or [1])
    depths = intervals.groupBy(substring_index("pattern", "/", 1).alias("domain"))
    depths = materialize(depths.agg(collect_set("segments").alias("depths")))

    def explode_counts(counts: Column | str, array_col: str) -> Column:
        return explode(F.filter(counts, lambda count: count <= size(array_col)))

    lookups = captures.select("*", *_split_url("url")).withColumn(
        "count", explode_counts(label_counts, "labels")
    )
    lookups = lookups.withColumn(
        "domain", array_join(F.slice("labels", -col("count"), "count"), ".")
    )
    lookups = join_dimension(lookups, depths, "domain", "inner").withColumn(
        "depth", explode_counts("depths", "segments")
    )
    pattern = _build_pattern(array("domain"), F.slice("segments", 1, "depth")).alias(
        "pattern"
    )
    listed = intervals.select("pattern").distinct()
    return materialize(
        join_dimension(
            lookups.select(*captures.columns, pattern), listed, "pattern", "left_semi"
        )
    )


@staged
def _match_active_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the most specific matching rule that was active at each capture's fetch time.

    A pattern's intervals do not overlap, so an as-of join only needs the latest one starting at or before that time.
    """
    intervals = materialize(build_validity_intervals(entries))
    interval = struct(
        "valid_from", "valid_to", "action", "category", "labels", "segments"
    ).alias("interval")
    asof_time = (col("valid_from") - expr("INTERVAL 1 MICROSECOND")).alias("fetched_at")
    history = intervals.select("pattern", asof_time, interval)
    joined = asof_join_max(
        _match_listed_patterns(captures, intervals),
        history,
        "pattern",
        "fetched_at",
        "interval",
    )

    is_expired = coalesce(col("fetched_at") >= col("interval.valid_to"), lit(False))
    active = joined.filter(col("interval").isNotNull() & ~is_expired).select(
        *captures.columns, "pattern", "interval.*"
    )
    return latest_per_key(active, captures.columns, ["labels", "segments"]).select(
        *captures.columns, *_RULE_COLUMNS
    )
