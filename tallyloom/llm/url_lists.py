"""Point-in-time filtering of web captures against blocklists and allowlists, using only built-in Spark functions.

A list is a change log with columns ``pattern``, ``effective_date``, ``action``, ``category`` and ``expiry_date``. A
pattern is a host with an optional path prefix, and also matches subdomains and subpaths. The action is ``block``,
``allow`` (an exception to a broader block) or ``remove`` (deletes the pattern from the list).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tallyloom.llm.tables import pack_record, unpack_record
from tallyloom.operators.joins import skew_join
from tallyloom.runtime import materialize

# An optional scheme and user, the host (group 1), an optional port, and the path (group 2).
URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/\\?#]*@)?(\[[^\]]*\]|[^/\\?#:\s]*)(?::[^/\\?#]*)?([^?#\s]*)"
# In ascending order of precedence for entries with the same pattern and effective date.
ACTIONS = ["remove", "allow", "block"]


def _host_labels(url: Column) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url, URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url: Column) -> Column:
    return F.array_remove(F.split(F.regexp_extract(url, URL_PATTERN, 2), r"[/\\]"), "")


def _pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the half-open intervals ``[valid_from, valid_to)`` during which each pattern is blocked or allowed.

    An entry is valid until it expires or the pattern's next entry takes effect, whichever comes first; a null
    ``valid_to`` is open-ended. Entries are deduplicated per pattern and day, preferring block over allow over remove,
    then the latest expiry, then the greatest category. This bounds each pattern's history to one row per day. Entries
    without a host, an effective date or a known action are ignored.
    """
    labels = _host_labels(F.col("pattern"))
    segments = _path_segments(F.col("pattern"))
    action = F.lower("action")
    expiry = F.col("expiry_date").try_cast("date")
    entry = F.struct(
        F.array_position(F.lit(ACTIONS), action).alias("precedence"),
        expiry.isNull().alias("lasts"),
        expiry.alias("expiry"),
        F.col("category").cast("string").alias("category"),
        action.alias("action"),
    )
    parsed_df = entries.filter(F.size(labels) > 0).select(
        _pattern(labels, segments).alias("pattern"),
        F.size(labels).alias("labels"),
        F.size(segments).alias("segments"),
        F.col("effective_date").try_cast("date").alias("valid_from"),
        entry.alias("entry"),
    )
    keys = ["pattern", "labels", "segments", "valid_from"]
    valid_df = parsed_df.filter("valid_from IS NOT NULL AND entry.precedence > 0")
    deduplicated_df = valid_df.groupBy(keys).agg(F.max("entry").alias("entry"))
    valid_to = F.least(
        F.lead("valid_from").over(Window.partitionBy("pattern").orderBy("valid_from")),
        "entry.expiry",
    )
    intervals_df = deduplicated_df.select(
        *keys, valid_to.alias("valid_to"), "entry.action", "entry.category"
    )
    return intervals_df.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def _fetch_date(captures: DataFrame) -> Column:
    if isinstance(captures.select("fetched_at").schema[0].dataType, TimestampType):
        return F.date_from_unix_date(
            F.floor(F.unix_seconds("fetched_at") / 86400).cast("int")
        )
    return F.col("fetched_at").try_cast("date")


def _covering_patterns(labels: Column, segments: Column) -> Column:
    def expand_path_prefixes(label_start: Column) -> Column:
        host = F.slice(labels, label_start, F.size(labels))
        return F.transform(
            F.sequence(F.lit(0), F.size(segments)),
            lambda n: _pattern(host, F.slice(segments, 1, n)),
        )

    return F.flatten(
        F.transform(F.sequence(F.lit(1), F.size(labels)), expand_path_prefixes)
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the matching list entry to each capture (``url``, ``fetched_at``) via an as-of join.

    The most specific entry valid on the fetch date applies: most host labels first, then longest path. It populates
    ``pattern``, ``action``, ``category``, ``valid_from`` and ``valid_to``, overwriting any existing columns with those
    names. Hosts match case-insensitively and paths case-sensitively; scheme, user, port, query and fragment are
    ignored. Timezone-aware timestamps are converted to UTC dates.

    Each URL is expanded into candidate patterns, up to the list's maximum depth, and equi-joined to one history row per
    pattern. A skewed host, even one with a third of the captures, is therefore salted and never fans out per entry.

    Captures without a host or fetch time match nothing and are not blocked, and an empty list blocks nothing.
    Duplicate captures are preserved and flagged alike. Empty input returns no rows.
    """
    interval = F.struct("pattern", "action", "category", "valid_from", "valid_to")
    by_pattern = validity_intervals(entries).groupBy("pattern", "labels", "segments")
    histories_df = materialize(
        by_pattern.agg(F.collect_list(interval).alias("history"))
    )
    max_labels, max_segments = histories_df.agg(
        F.max("labels"), F.max("segments")
    ).first()

    labels = F.reverse(
        F.slice(F.reverse(_host_labels(F.col("url"))), 1, max_labels or 0)
    )
    segments = F.slice(_path_segments(F.col("url")), 1, max_segments or 0)
    visit_key = F.struct(
        labels.alias("labels"),
        segments.alias("segments"),
        _fetch_date(captures).alias("day"),
    )
    visits_df = captures.select(pack_record(captures), visit_key.alias("visit"))

    candidate_pattern = F.explode(
        _covering_patterns(F.col("visit.labels"), F.col("visit.segments"))
    )
    candidates_df = (
        visits_df.select("visit")
        .filter("size(visit.labels) > 0")
        .withColumn("pattern", candidate_pattern)
    )
    active_entry = F.expr(
        "get(filter(history, s -> s.valid_from <= visit.day AND nvl(visit.day < s.valid_to, true)), 0)"
    )
    matches_df = (
        skew_join(candidates_df, histories_df, ["pattern"])
        .withColumn("entry", active_entry)
        .filter("entry IS NOT NULL")
    )
    best_matches_df = matches_df.groupBy("visit").agg(
        F.max_by("entry", F.struct("labels", "segments")).alias("entry")
    )

    joined_df = skew_join(visits_df, materialize(best_matches_df), ["visit"], "left")
    entry_cols = {
        name: F.col("entry")[name]
        for name in ("pattern", "action", "category", "valid_from", "valid_to")
    }
    return unpack_record(
        joined_df, {"blocked": entry_cols["action"].eqNullSafe("block"), **entry_cols}
    )
