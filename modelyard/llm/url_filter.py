"""Point-in-time URL filtering: check each capture against the blocklists and allowlists as of its fetch time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.columns import let
from modelyard.llm.rows import temp_column_name
from modelyard.plans.joins import salted_join
from modelyard.plans.shared import store

DEFAULT_PERIOD = timedelta(days=7)
# In ascending priority, to break ties between entries with the same pattern and timestamp.
ACTIONS = ["remove", "block", "allow"]
# Matches an optional scheme and user, the host, an optional port and the path.
URL_REGEX = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?)?(\[[^\]]*\]|[^/?#:@\s]+)(?::\d+)?(/[^?#]*)?(?:[?#]|\s*$)"


def validity_intervals(
    entries: DataFrame, period: timedelta = DEFAULT_PERIOD
) -> DataFrame:
    """Convert timestamped list entries into ``(list_name, pattern, action, valid_from, valid_to)`` intervals.

    ``entries`` has ``list_name``, ``pattern``, ``action``, ``listed_at`` and ``expires_at``. A pattern is a domain,
    which also matches its subdomains, with an optional path, which also matches its subpaths. A ``block`` or ``allow``
    entry is valid from ``listed_at`` until it expires or is superseded by a newer entry for the same list and pattern;
    ``remove`` only closes the previous interval. ``valid_to`` is exclusive, and null for open-ended intervals.

    Entries without a timestamp, a host or a known action are ignored. A null list name is treated as its own list. On
    equal timestamps, priority is allow, block, remove, then the later expiry; duplicate entries count once.
    """
    history_key = ["list_name", "pattern"]
    priority = F.array_position(F.lit(ACTIONS), F.lower("action"))
    expires_at = F.col("expires_at").cast("timestamp")
    sort_key = F.struct(
        priority.alias("strength"),
        expires_at.isNull().alias("lasting"),
        expires_at.alias("expires_at"),
    )
    cleaned = entries.select(
        "list_name",
        let(
            _parse_url(F.col("pattern")),
            lambda parts: _format_pattern(parts["labels"], parts["segments"]),
        ).alias("pattern"),
        F.col("listed_at").cast("timestamp").alias("valid_from"),
        sort_key.alias("terms"),
    )
    changes = (
        cleaned.filter(
            F.col("pattern").rlike("^[^/]")
            & F.col("valid_from").isNotNull()
            & (F.col("terms.strength") > 0)
        )
        .groupBy(*history_key, "valid_from")
        .agg(F.max("terms").alias("terms"))
        .withColumn("period", _period_index(F.col("valid_from"), period))
    )

    # Each history is sorted per period. A sentinel row at the next period's first change closes the last interval.
    first_changes = changes.groupBy(*history_key, "period").agg(
        F.min("valid_from").alias("valid_from")
    )
    sentinels = first_changes.withColumn(
        "period",
        F.lag("period").over(Window.partitionBy(*history_key).orderBy("period")),
    )
    next_change = F.lead("valid_from").over(
        Window.partitionBy(*history_key, "period").orderBy("valid_from")
    )
    intervals = changes.unionByName(
        sentinels.dropna(subset="period"), allowMissingColumns=True
    ).select(
        *history_key,
        F.element_at(F.lit(ACTIONS), F.col("terms.strength").cast("int")).alias(
            "action"
        ),
        "valid_from",
        F.least(next_change, F.col("terms.expires_at")).alias("valid_to"),
    )
    return intervals.filter(
        (F.col("action") != "remove") & _is_before_valid_to(F.col("valid_from"))
    )


def filter_captures(
    captures: DataFrame, intervals: DataFrame, period: timedelta = DEFAULT_PERIOD
) -> DataFrame:
    """Add ``verdict``, ``kept`` and the matching ``entry`` to each capture, based on its ``url`` as of ``fetched_at``.

    Among the :func:`validity_intervals` that match a capture, the longest host and then the longest path takes
    precedence; ties go to allow over block, then to the list name that sorts last. The verdict is ``block``, ``allow``
    or ``unlisted``. Case, scheme, user, port, query and fragment are ignored.

    A null or hostless URL is ``invalid`` and is not kept. A capture without a timestamp is ``undated``: it matches no
    entry and is kept. Long URLs are not truncated, duplicate rows get the same verdict, empty lists block nothing,
    empty input returns no rows, and other columns are passed through.
    """
    intervals = store(intervals, "list_intervals")
    parsed_url = _parse_url(F.col("url"))
    fetched_at = F.col("fetched_at").cast("timestamp")
    visit_key = F.struct(
        F.col("url").cast("string").alias("url"), fetched_at.alias("fetched_at")
    )
    visits = store(captures.groupBy(visit_key.alias("visit")).count(), "visits")
    matched_entries = _join_entries_as_of(visits, intervals, period)

    entry_col = temp_column_name(captures)
    keyed = captures.select(visit_key.alias("visit"), F.struct("*").alias("row"))
    joined = salted_join(keyed, matched_entries, "visit", counts=visits).select(
        "row.*", F.col("entry").alias(entry_col)
    )
    verdict = (
        F.when(F.size(parsed_url["labels"]) == 0, "invalid")
        .when(fetched_at.isNull(), "undated")
        .otherwise(F.coalesce(F.col(entry_col)["action"], F.lit("unlisted")))
    )
    is_kept = ~verdict.isin("invalid", "block")
    return joined.withColumns(
        {"verdict": verdict, "kept": is_kept, "entry": F.col(entry_col)}
    ).drop(entry_col)


def _join_entries_as_of(
    visits: DataFrame, intervals: DataFrame, period: timedelta
) -> DataFrame:
    """As-of join visits to list entries. Keying on pattern and period limits each visit to its own period's entries."""
    parsed_pattern = _parse_url(F.col("pattern"))
    depths = [
        F.size(parsed_pattern[part]).alias(f"n_{part}")
        for part in ("labels", "segments")
    ]
    max_depths = (
        intervals.select(*depths).agg(F.max("n_labels"), F.max("n_segments")).first()
    )
    patterns = _candidate_patterns(
        F.col("visit.url"), *[depth or 0 for depth in max_depths]
    )
    join_key = F.struct(
        "pattern", _period_index(F.col("visit.fetched_at"), period).alias("period")
    )
    probes = visits.select("visit", F.explode(patterns).alias("pattern")).select(
        "visit", join_key.alias("slot")
    )

    last_period = F.coalesce(
        _period_index(F.col("valid_to"), period), F.col("slot.period")
    )
    overlaps = F.col("slot.period").between(
        _period_index(F.col("valid_from"), period), last_period
    )
    key_counts = probes.groupBy("slot").count()
    keyed_intervals = key_counts.join(
        intervals, (F.col("slot.pattern") == F.col("pattern")) & overlaps
    )
    joined = salted_join(probes, keyed_intervals, "slot", "inner", counts=key_counts)

    fetched_at = F.col("visit.fetched_at")
    active = joined.filter(
        (F.col("valid_from") <= fetched_at) & _is_before_valid_to(fetched_at)
    )
    entry = F.struct("list_name", "pattern", "action", "valid_from", "valid_to").alias(
        "entry"
    )
    precedence = F.struct(*depths, (F.col("action") == "allow").alias("allows"), entry)
    return active.groupBy("visit").agg(F.max(precedence)["entry"].alias("entry"))


def _candidate_patterns(url: Column, max_labels: int, max_segments: int) -> Column:
    """Return every combination of host suffix and path prefix, up to the maximum depth of the listed patterns."""

    def build_patterns(parts: Column) -> Column:
        labels = parts["labels"]
        segments = parts["segments"]
        n_labels = F.array_remove(
            F.sequence(F.lit(0), F.least(F.size(labels), F.lit(max_labels))), 0
        )
        n_segments = F.sequence(
            F.lit(0), F.least(F.size(segments), F.lit(max_segments))
        )

        def expand_host_suffix(n: Column) -> Column:
            return F.transform(
                n_segments,
                lambda depth: _format_pattern(
                    F.slice(labels, -n, n), F.slice(segments, 1, depth)
                ),
            )

        return F.flatten(F.transform(n_labels, expand_host_suffix))

    return let(_parse_url(url), build_patterns)


def _parse_url(url: Column) -> Column:
    """Parse a URL into lowercase host ``labels`` and path ``segments``; both are empty if there is no host."""
    host, path = (
        F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), URL_REGEX, group)
        for group in (1, 2)
    )
    labels = F.split(host, r"\.")
    segments = F.split(F.trim(path), "/")
    return F.struct(
        F.array_remove(labels, "").alias("labels"),
        F.array_remove(segments, "").alias("segments"),
    )


def _format_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _period_index(timestamp: Column, period: timedelta) -> Column:
    return F.floor(F.unix_seconds(timestamp) / period.total_seconds())


def _is_before_valid_to(timestamp: Column) -> Column:
    return F.col("valid_to").isNull() | (timestamp < F.col("valid_to"))
