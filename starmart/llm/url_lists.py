"""Judge page captures by dated URL lists, as the lists stood when the page was fetched.

List entries are events: from its date on, an entry blocks or allows a domain with
its subdomains, or a URL with what lies below it, until the next event for the same
target. The events become validity intervals, and each capture is joined to the
intervals of its own domains and paths that hold its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored


def normal_url(url: Column) -> Column:
    """Host in lower case and path, without scheme, user, port, query, fragment and closing slash."""
    bare = F.regexp_replace(F.trim(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://|[?#].*$", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(bare, r"^([^/]*)", 1), r"^.*@|:\d*$|\.$", ""))
    return F.regexp_replace(F.concat(host, F.regexp_replace(bare, r"^[^/]*", "")), r"/+$", "")


def targets(url: Column) -> Column:
    """All list targets that cover a normal URL, the most specific first: its paths, then its domains."""
    parts = F.split(url, "/")
    labels = F.split(parts[0], r"\.")
    paths = F.transform(F.sequence(F.size(parts), F.lit(2), F.lit(-1)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    return F.array_distinct(F.when(F.size(parts) > 1, F.concat(paths, domains)).otherwise(domains))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``target``, ``action``, ``valid_from`` and ``valid_until`` (exclusive, null if open) of the list entries.

    ``entries`` has ``target``, ``action`` (block, allow or remove) and ``listed_at``.
    Of several entries for a target at one time block wins over allow, and allow over
    remove. Entries with a null in any of the three have no effect.
    """
    events = entries.where("target is not null and listed_at is not null and action in ('block', 'allow', 'remove')")
    events = events.groupBy(normal_url(F.col("target")).alias("target"), "listed_at").agg(F.max_by("action", F.expr("array_position(array('remove', 'allow', 'block'), action)")).alias("action"))
    until = F.lead("listed_at").over(Window.partitionBy("target").orderBy("listed_at"))
    return events.select("target", "action", F.col("listed_at").alias("valid_from"), until.alias("valid_until")).where("action <> 'remove'")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The captures with ``blocked`` and the ``matched_target`` that decided.

    ``captures`` has ``url`` and ``fetched_at`` beside any other columns. The most
    specific target with an entry active at ``fetched_at`` decides; without one, or
    without a URL or time, a capture is not blocked. Repeated captures are all kept.
    """
    seen = captures.where("url is not null and fetched_at is not null").select("url", "fetched_at").distinct()
    keys = seen.select("url", "fetched_at", F.posexplode(targets(normal_url(F.col("url")))).alias("place", "target"))
    # As a stored table its size is known: a small list goes to all tasks, and with a long
    # one Spark can split the captures of a domain that very many share, such as "com".
    valid = stored(validity_intervals(entries), "intervals")
    active = keys.join(valid, (keys.target == valid.target) & (keys.fetched_at >= valid.valid_from) & (valid.valid_until.isNull() | (keys.fetched_at < valid.valid_until)))
    decision = "_".join(["decision", *captures.columns])  # no column of the captures has this name
    decided = active.groupBy("url", "fetched_at").agg(F.min(F.struct("place", keys.target.alias("target"), "action")).alias(decision))
    judged = captures.join(decided, ["url", "fetched_at"], "left")
    columns = [captures[c] for c in captures.columns if c not in ("url", "fetched_at", "blocked", "matched_target")]
    return judged.select("url", "fetched_at", *columns, F.coalesce(judged[decision]["action"] == "block", F.lit(False)).alias("blocked"), judged[decision]["target"].alias("matched_target"))
