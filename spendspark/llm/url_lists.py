"""Classify each page capture against the blocklists and allowlists as of its fetch time.

Each list is a change log. A *target* is a domain, which also matches its subdomains, with an optional
path, which also matches its subpaths: ``example.org`` or ``example.org/forum``. Hosts are case-insensitive,
and the scheme, user, port, query and fragment are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    asc_nulls_first,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    element_at,
    explode,
    flatten,
    least,
    lit,
    lower,
    regexp_extract,
    rtrim,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_url_decode,
    when,
)

from spendspark.functions.columns import ColumnLike, bind_once, make_struct
from spendspark.operators.grouping import union_all, with_preceding_aggregates
from spendspark.scratch import broadcast_if_small, materialize, run_and_materialize

# Actions in ascending priority. If changes to an entry share a timestamp, the highest priority wins.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"\A\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
_ENTRY_KEY_COLUMNS = ["list_name", "target"]


def _parse_url(url: ColumnLike) -> Column:
    """Parse a URL into a struct of host ``labels`` and path ``segments``."""
    path = rtrim(regexp_extract(url, _URL_PATTERN, 2))
    return make_struct(
        labels=array_remove(
            split(lower(regexp_extract(url, _URL_PATTERN, 1)), r"\."), ""
        ),
        segments=array_remove(split(coalesce(try_url_decode(path), path), "/"), ""),
    )


def _format_target(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _action_priority(action: ColumnLike) -> Column:
    return array_position(lit(list(ACTIONS)), lower(action))


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 intervals: ``list_name``, ``target``, ``action``, ``valid_from`` and ``valid_to``.

    ``changes`` has ``list_name``, ``target``, ``action`` (one of ``ACTIONS``) and ``changed_at``. Intervals are
    start-inclusive and end-exclusive, with a null end while still active. Repeating an action is a no-op.
    Changes without a host, a timestamp or a known action are ignored, and a null list name becomes ''.
    """
    parsed_df = changes.select(
        coalesce("list_name", lit("")).alias("list_name"),
        _parse_url("target").alias("address"),
        _action_priority("action").alias("strictness"),
        col("changed_at").cast("timestamp"),
    ).where(
        (size("address.labels") > 0)
        & (col("strictness") > 0)
        & col("changed_at").isNotNull()
    )
    target = _format_target(col("address.labels"), col("address.segments")).alias(
        "target"
    )
    strictest_action = element_at(
        lit(list(ACTIONS)), F.max("strictness").cast("int")
    ).alias("action")
    events_df = parsed_df.groupBy("list_name", target, "changed_at").agg(
        strictest_action
    )

    action = col("action")
    next_change_aggs = {
        f"next_{name}": (F.min, when(action == name, col("changed_at")))
        for name in ACTIONS
    }
    valid_to = least(
        *(when(action != name, col(f"next_{name}")) for name in ACTIONS)
    ).alias("valid_to")
    listings_df = with_preceding_aggregates(
        events_df, _ENTRY_KEY_COLUMNS, [desc("changed_at")], next_change_aggs
    ).where(action != "remove")
    intervals_df = listings_df.groupBy(*_ENTRY_KEY_COLUMNS, "action", valid_to).agg(
        F.min("changed_at").alias("valid_from")
    )
    return intervals_df.select(*_ENTRY_KEY_COLUMNS, "action", "valid_from", "valid_to")


def _target_depth() -> Column:
    """Count a target's host ``labels`` and path ``segments``. A deeper target is more specific."""
    n_labels = size(split(substring_index("target", "/", 1), r"\."))
    return make_struct(labels=n_labels, segments=size(split("target", "/")) - 1)


def _candidate_targets(
    parsed_url: Column, max_labels: int, max_segments: int
) -> Column:
    """Return every target that would match a parsed URL, up to the maximum depth found in any list."""
    labels = parsed_url["labels"]
    segments = parsed_url["segments"]
    depths = sequence(lit(0), least(size(segments), lit(max_segments)))

    def build_domain_targets(_label: Column, index: Column) -> Column:
        domain = F.slice(labels, -index - 1, index + 1)
        return transform(
            depths, lambda depth: _format_target(domain, F.slice(segments, 1, depth))
        )

    return flatten(transform(F.slice(labels, 1, max_labels), build_domain_targets))


def _join_active_entries(fetches_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """As-of join each fetch to the entries that match its URL and were active at its fetch time.

    Fetches and intervals are unioned and sorted by entry and time, and each fetch takes the latest preceding
    interval. The cost of a hot key is thus their sum rather than their product, and is spread across tasks.
    """
    max_depths = intervals_df.agg(
        *(
            coalesce(F.max(_target_depth()[part]), lit(0))
            for part in ("labels", "segments")
        )
    ).first()
    targets = explode(
        bind_once(
            _parse_url("url"),
            lambda parsed_url: _candidate_targets(parsed_url, *max_depths),
        )
    ).alias("target")
    candidates_df = fetches_df.select("*", targets).join(
        intervals_df.select(*_ENTRY_KEY_COLUMNS).distinct(), "target"
    )
    listing = struct("valid_from", "valid_to", "action").alias("listing")
    timeline_df = union_all(
        [
            intervals_df.select(
                *_ENTRY_KEY_COLUMNS, col("valid_from").alias("fetched_at"), listing
            ),
            candidates_df,
        ]
    )
    latest_df = with_preceding_aggregates(
        timeline_df,
        _ENTRY_KEY_COLUMNS,
        ["fetched_at", asc_nulls_first("url")],
        {"last": (F.max, "listing")},
    )
    is_active = col("last").isNotNull() & coalesce(
        col("fetched_at") < col("last.valid_to"), lit(True)
    )
    return latest_df.where(col("url").isNotNull() & is_active).select(
        "url", "fetched_at", *_ENTRY_KEY_COLUMNS, "last.*"
    )


def classify_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the point-in-time list verdict to every row of ``captures``, based on its ``url`` and ``fetched_at``.

    ``verdict`` is 'block', 'allow', 'unlisted', or 'unreadable' for a capture without a host or a timestamp.
    Of the ``n_entries`` active entries, the one with the longest host and then the longest path wins, and
    supplies ``list_name``, ``target`` and ``listed_since``. Ties go to block over allow, then to the list name
    that sorts last. Duplicate rows are preserved, and existing columns with these five names are overwritten.
    """
    fetch_key = make_struct(
        url=col("url"), fetched_at=col("fetched_at").cast("timestamp")
    ).alias("fetch")
    fetches_df = captures.select(fetch_key).select("fetch.*").dropna().distinct()
    precedence = struct(
        _target_depth(),
        _action_priority("action"),
        *_ENTRY_KEY_COLUMNS,
        "action",
        "valid_from",
    )

    def resolve_verdicts() -> DataFrame:
        active_df = _join_active_entries(
            fetches_df, materialize(build_validity_intervals(changes))
        )
        return active_df.groupBy(fetch_key).agg(
            F.max(precedence).alias("entry"), count("*").alias("n_entries")
        )

    verdicts_df = broadcast_if_small(
        run_and_materialize(captures.sparkSession, resolve_verdicts)
    )
    joined_df = captures.select(fetch_key, struct("*").alias("capture")).join(
        verdicts_df, "fetch", "left"
    )
    is_readable = (size(_parse_url("fetch.url")["labels"]) > 0) & col(
        "fetch.fetched_at"
    ).isNotNull()
    verdict_columns = {
        "verdict": coalesce(
            "entry.action", when(is_readable, "unlisted"), lit("unreadable")
        ),
        "list_name": col("entry.list_name"),
        "target": col("entry.target"),
        "listed_since": col("entry.valid_from"),
        "n_entries": coalesce("n_entries", lit(0)),
    }
    passthrough_columns = {
        name: col("capture")[name]
        for name in captures.columns
        if name.lower() not in verdict_columns
    }
    return joined_df.select(
        *(
            column.alias(name)
            for name, column in (passthrough_columns | verdict_columns).items()
        )
    )
