"""Point-in-time filtering of captured URLs against the blocklists and allowlists in effect at fetch time.

Dated entries are converted to validity intervals. Each capture is exploded into a few candidate rule keys, built from
its host suffixes and path prefixes, then matched in an as-of join on rule and day. Skewed hosts, such as one with a
third of all captures, are salted, and a capture joins only to the rule versions active on its day. No UDFs are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.frames import bind_once, null_to_empty
from slotwise.relational.lookup import lookup_join
from slotwise.storage import checkpoint

ACTIONS = ("remove", "allow", "block")

# Browsers treat a backslash as a slash, and the ideographic and full-width stops in a host as dots.
_LABEL_SEPARATOR_PATTERN = "[.。．｡]"
_SCHEME_AND_USER_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?[/\\]{2})?+(?:[^/\\?#]*@)?+"
)
_HOST_AND_PORT_PATTERN = r"(\[[0-9A-Fa-f:.]+\]|[^\s/\\?#:]+)(?::\d*)?(?=[/\\?#]|\s*\z)"
_URL_PATTERN = rf"{_SCHEME_AND_USER_PATTERN}{_HOST_AND_PORT_PATTERN}([^\s?#]*)"


def _percent_decode(text: Column) -> Column:
    """Decode percent escapes, leaving plus signs and unescaped percent signs unchanged."""
    escaped = F.regexp_replace(null_to_empty(text), "%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def _split_non_empty(text: str | Column, separator: str) -> Column:
    return F.array_remove(F.split(text, separator), "")


def _parse_host_labels(host: Column) -> Column:
    return _split_non_empty(
        F.lower(F.trim(_percent_decode(host))), _LABEL_SEPARATOR_PATTERN
    )


def _parse_path_segments(path: Column, max_segments: int | None = None) -> Column:
    """Split a path into decoded segments as a server would, resolving ``.`` and ``..`` over the whole path.

    :param max_segments: maximum number of leading segments to return. Setting it keeps the cost linear in path length.
    """

    def apply_segment(acc: Column, segment: Column) -> Column:
        depth = F.greatest(
            F.lit(0), acc["depth"] + F.when(segment == "..", -1).otherwise(1)
        )
        leading = F.slice(
            F.array_append(acc["leading"], segment),
            1,
            F.least(depth, F.lit(max_segments)),
        )
        return F.struct(depth.alias("depth"), leading.alias("leading"))

    root = F.struct(
        F.lit(0).alias("depth"), F.array().cast("array<string>").alias("leading")
    )
    return F.aggregate(
        F.array_remove(_split_non_empty(_percent_decode(path), r"[/\\]"), "."),
        root,
        apply_segment,
    )["leading"]


def build_validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Build rule validity intervals from entries with ``list_name, domain, path_prefix, action, effective_at``.

    A ``block`` or ``allow`` entry is valid from ``valid_from`` until the action next changes for the same list, domain
    and prefix. ``valid_to`` is exclusive, and null if there is no later change. ``remove`` only closes an interval.

    Timestamp ties resolve to ``block``, then ``allow``, then ``remove``. Repeated entries are deduplicated. A null
    prefix covers the whole site, and a null list name is treated as its own list. Entries without a domain, a timestamp
    or a valid action are ignored.
    """
    valid_entries_df = entries_df.select(
        "list_name",
        F.array_join(_parse_host_labels(F.col("domain")), ".").alias("domain"),
        F.array_join(_parse_path_segments(F.col("path_prefix")), "/").alias(
            "path_prefix"
        ),
        F.col("effective_at").alias("valid_from"),
        F.array_position(F.lit(list(ACTIONS)), F.col("action"))
        .cast("int")
        .alias("strength"),
    ).where(
        (F.col("domain") != "")
        & F.col("valid_from").isNotNull()
        & (F.col("strength") > 0)
    )
    rule_key = ["list_name", "domain", "path_prefix"]
    top_priority_action = F.element_at(F.lit(list(ACTIONS)), F.max("strength"))
    deduplicated_df = valid_entries_df.groupBy(*rule_key, "valid_from").agg(
        top_priority_action.alias("action")
    )

    def keep_action_changes(df: DataFrame, *partition_cols: Column) -> DataFrame:
        prev_action = F.lag("action").over(
            Window.partitionBy(*rule_key, *partition_cols).orderBy("valid_from")
        )
        return (
            df.withColumn("is_change", ~F.col("action").eqNullSafe(prev_action))
            .where("is_change")
            .drop("is_change")
        )

    # Drop unchanged actions within each day first, so the window over a rule's full history processes few rows.
    history_df = keep_action_changes(
        keep_action_changes(deduplicated_df, F.to_date("valid_from"))
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy(*rule_key).orderBy("valid_from")
    )
    return history_df.withColumn("valid_to", valid_to).where(
        F.col("action") != "remove"
    )


def apply_url_rules(
    captures_df: DataFrame, entries_df: DataFrame, id_column: str = "page_id"
) -> DataFrame:
    """Return each capture (ID, ``url``, ``fetched_at``) with its ``host``, ``verdict``, matched rule and ``kept`` flag.

    A rule matches its domain and all subdomains case-insensitively, and paths under its prefix by whole segments. Among
    the rules active at fetch time, precedence goes to the most labels, then the most segments, then ``block``, then the
    last list by name. The verdict is ``block``, ``allow`` or ``unlisted``, and the last two are kept. Percent escapes,
    backslashes and dot segments are resolved first, so they cannot be used to bypass a rule.

    A null URL or one without a host is ``invalid``, and a capture without a timestamp is ``undated``; neither is kept.
    Duplicate rows are preserved. Other columns are ignored.
    """
    intervals_df = checkpoint(
        build_validity_intervals(entries_df).withColumns(
            {
                "n_labels": F.size(
                    _split_non_empty("domain", _LABEL_SEPARATOR_PATTERN)
                ),
                "n_segments": F.size(_split_non_empty("path_prefix", "/")),
            }
        )
    )
    max_labels, max_segments = intervals_df.agg(
        F.max("n_labels"), F.max("n_segments")
    ).first()

    capture = F.struct(F.col(id_column).alias("id"), "url", "fetched_at").alias(
        "capture"
    )
    labels = _parse_host_labels(F.regexp_extract("capture.url", _URL_PATTERN, 1))
    segments = _parse_path_segments(
        F.regexp_extract("capture.url", _URL_PATTERN, 2), max_segments or 0
    )
    candidates_df = checkpoint(captures_df.groupBy(capture).count()).select(
        "capture",
        "count",
        F.to_date("capture.fetched_at").alias("day"),
        F.inline_outer(_build_candidate_rule_keys(labels, segments, max_labels or 1)),
    )

    join_keys = ["domain", "path_prefix", "day"]
    is_active_on_day = (F.to_date("valid_from") <= F.col("day")) & (
        F.col("day") <= F.coalesce(F.to_date("valid_to"), "day")
    )
    daily_rules_df = (
        candidates_df.select(*join_keys)
        .distinct()
        .join(intervals_df, join_keys[:2])
        .where(is_active_on_day)
    )
    joined_df = lookup_join(
        candidates_df, daily_rules_df, join_keys, spread_by=["capture"], how="left"
    )

    fetched_at = F.col("capture.fetched_at")
    is_active_at_fetch = (F.col("valid_from") <= fetched_at) & F.coalesce(
        fetched_at < F.col("valid_to"), F.lit(True)
    )
    precedence_cols = (
        "n_labels",
        "n_segments",
        "action",
        "list_name",
        "domain",
        "path_prefix",
        "valid_from",
        "valid_to",
    )
    best_rule_df = joined_df.groupBy("capture", "count").agg(
        F.max(F.when(is_active_at_fetch, F.struct(*precedence_cols))).alias("rule")
    )

    verdict = (
        F.when(F.col("host").isNull(), "invalid")
        .when(fetched_at.isNull(), "undated")
        .otherwise(F.coalesce("rule.action", F.lit("unlisted")))
    )
    with_host_df = best_rule_df.withColumn(
        "host", F.nullif(F.array_join(labels, "."), F.lit(""))
    )
    return with_host_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "count"))
    ).select(
        F.col("capture.id").alias(id_column),
        "capture.url",
        fetched_at,
        "host",
        verdict.alias("verdict"),
        *(f"rule.{name}" for name in precedence_cols[3:]),
        verdict.isin("allow", "unlisted").alias("kept"),
    )


def _build_candidate_rule_keys(
    labels: Column, segments: Column, max_labels: int
) -> Column:
    """Return the cross product of host suffixes and path prefixes, up to the maximum depth of any rule."""

    def build_host_suffixes(parts: Column) -> Column:
        lengths = F.sequence(
            F.lit(1), F.greatest(F.lit(1), F.least(F.size(parts), F.lit(max_labels)))
        )
        return F.transform(
            lengths, lambda length: F.array_join(F.slice(parts, -length, length), ".")
        )

    def build_path_prefixes(parts: Column) -> Column:
        lengths = F.sequence(F.lit(0), F.size(parts))
        return F.transform(
            lengths, lambda length: F.array_join(F.slice(parts, 1, length), "/")
        )

    def cross_with_domains(paths: Column) -> Column:
        def build_domain_keys(domain: Column) -> Column:
            return F.transform(
                paths,
                lambda path: F.struct(
                    domain.alias("domain"), path.alias("path_prefix")
                ),
            )

        return F.flatten(
            F.transform(bind_once(labels, build_host_suffixes), build_domain_keys)
        )

    return bind_once(bind_once(segments, build_path_prefixes), cross_with_domains)
