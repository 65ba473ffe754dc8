"""Address-range file parsing, validation and the IP range join.

Spark has no range join: a bare ``between`` condition plans a nested loop
that compares every event with every rule.  Instead each rule is exploded
into the fixed-width address buckets it touches (``address >> bits``), events
join on their bucket and ``between`` stays as a residual.  For disjoint rules
an event meets at most a handful of candidates.  The bucket width is chosen
from the rule file so that the exploded table stays a small multiple of the
rule count; the exploded table is broadcast only when its row count is
checked to be under a bound, and otherwise joined by a shuffle on the bucket,
where adaptive execution splits skewed buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.ip import ipv4_to_long
from clickweave.runtime import materialize

UNKNOWN = "unknown"
RULE_FIELDS = 15
# Candidate bucket widths, in address bits dropped (8 = /24 buckets).
BUCKET_BITS = (8, 10, 12, 14, 16, 20, 24)
BROADCAST_MAX_ROWS = 1_000_000


def parse_ip_rules(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``start_ip, end_ip, country, province, city`` from the 15-field lines.

    Fields 2 and 3 (zero-based) are the numeric range ends, fields 5, 6 and 7
    the location, kept exactly as written.  A malformed line fails the job.
    """
    f = F.split(F.col(value_col), r"\|", -1)
    start = F.get(f, 2).try_cast("long")
    end = F.get(f, 3).try_cast("long")
    ok = (F.size(f) == RULE_FIELDS) & start.isNotNull() & end.isNotNull()
    checked = F.when(ok, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("malformed address-range line: "), F.coalesce(F.col(value_col), F.lit("null"))))
    )
    return lines.where(checked).select(
        start.alias("start_ip"),
        end.alias("end_ip"),
        F.get(f, 5).alias("country"),
        F.get(f, 6).alias("province"),
        F.get(f, 7).alias("city"),
    )


@dataclass(frozen=True)
class BucketPlan:
    bits: int
    rows: int

    @property
    def broadcast(self) -> bool:
        return self.rows <= BROADCAST_MAX_ROWS


def plan_buckets(rules: DataFrame) -> BucketPlan:
    """Pick the narrowest bucket width whose exploded table stays small.

    One aggregate over the rule table; its result is a single row.
    """
    valid = rules.where(F.col("start_ip") <= F.col("end_ip"))
    aggs = [F.count(F.lit(1)).alias("n")]
    for b in BUCKET_BITS:
        aggs.append(
            F.coalesce(F.sum(F.shiftright("end_ip", b) - F.shiftright("start_ip", b) + 1), F.lit(0)).alias(f"b{b}")
        )
    row = valid.agg(*aggs).first()
    limit = max(4 * row["n"], 100_000)
    for b in BUCKET_BITS:
        if row[f"b{b}"] <= limit:
            return BucketPlan(b, int(row[f"b{b}"]))
    b = BUCKET_BITS[-1]
    return BucketPlan(b, int(row[f"b{b}"]))


def explode_buckets(rules: DataFrame, bits: int) -> DataFrame:
    valid = rules.where(F.col("start_ip") <= F.col("end_ip"))
    return valid.withColumn(
        "_bucket", F.explode(F.sequence(F.shiftright("start_ip", bits), F.shiftright("end_ip", bits)))
    )


def rule_conflicts(rules: DataFrame, plan: BucketPlan | None = None) -> DataFrame:
    """Overlapping pairs and inverted ranges of a rule table.

    ``kind, start_ip_a, end_ip_a, start_ip_b, end_ip_b``.  A pair of lines whose
    ranges share an address appears once, the range starting lower (ties: lower
    end) as ``a``; an inverted range (start > end) appears as ``a`` alone.
    Pairs are found with the bucket join, each counted only in the bucket that
    holds its first shared address.
    """
    plan = plan or plan_buckets(rules)
    ided = rules.select("start_ip", "end_ip").withColumn("_id", F.monotonically_increasing_id())
    ex = explode_buckets(ided, plan.bits)
    a = ex.alias("a")
    b = ex.alias("b")
    first_shared = F.greatest(F.col("a.start_ip"), F.col("b.start_ip"))
    pairs = a.join(
        b,
        (F.col("a._bucket") == F.col("b._bucket"))
        & (F.col("a._id") < F.col("b._id"))
        & (F.col("a.start_ip") <= F.col("b.end_ip"))
        & (F.col("b.start_ip") <= F.col("a.end_ip"))
        & (F.col("a._bucket") == F.shiftright(first_shared, plan.bits)),
    )
    a_first = (F.col("a.start_ip") < F.col("b.start_ip")) | (
        (F.col("a.start_ip") == F.col("b.start_ip")) & (F.col("a.end_ip") <= F.col("b.end_ip"))
    )
    overlaps = pairs.select(
        F.lit("overlap").alias("kind"),
        F.when(a_first, F.col("a.start_ip")).otherwise(F.col("b.start_ip")).alias("start_ip_a"),
        F.when(a_first, F.col("a.end_ip")).otherwise(F.col("b.end_ip")).alias("end_ip_a"),
        F.when(a_first, F.col("b.start_ip")).otherwise(F.col("a.start_ip")).alias("start_ip_b"),
        F.when(a_first, F.col("b.end_ip")).otherwise(F.col("a.end_ip")).alias("end_ip_b"),
    )
    inverted = rules.where(F.col("start_ip") > F.col("end_ip")).select(
        F.lit("inverted").alias("kind"),
        F.col("start_ip").alias("start_ip_a"),
        F.col("end_ip").alias("end_ip_a"),
        F.lit(None).cast("long").alias("start_ip_b"),
        F.lit(None).cast("long").alias("end_ip_b"),
    )
    return overlaps.unionByName(inverted)


def assert_usable(rules: DataFrame, plan: BucketPlan | None = None) -> None:
    """Fail when the rule table has overlapping or inverted ranges."""
    bad = rule_conflicts(rules, plan).limit(5).collect()
    if bad:
        raise ValueError(f"address-range file has overlapping or inverted ranges, e.g. {bad}")


@dataclass(frozen=True)
class RangeIndex:
    """A rule table prepared for the bucketed range join."""

    buckets: DataFrame
    bits: int
    broadcast: bool


def build_range_index(rules: DataFrame, validate: bool = True) -> RangeIndex:
    """Prepare ``rules`` for :func:`geolocate`.

    Exact repeats of a line say the same thing and are kept once; ranges
    that still overlap, or are inverted, make the lookup ambiguous and fail.
    The de-duplicated rules are checkpointed once, since sizing, validation
    and the join each read them.
    """
    rules = materialize(rules.distinct())
    plan = plan_buckets(rules)
    if validate:
        assert_usable(rules, plan)
    ex = explode_buckets(rules, plan.bits).select(
        "_bucket",
        F.col("start_ip").alias("_rule_start"),
        F.col("end_ip").alias("_rule_end"),
        F.col("country").alias("_rule_country"),
        F.col("province").alias("_rule_province"),
        F.col("city").alias("_rule_city"),
    )
    return RangeIndex(ex, plan.bits, plan.broadcast)


def geolocate(events: DataFrame, index: RangeIndex, ip_col: str = "ip") -> DataFrame:
    """Left range join of each event's address to the rule holding it.

    Adds ``country``, ``province`` and ``city`` from the matching rule, or
    ``unknown`` three times when no rule holds the address.  Rows without an
    address stay, with ``unknown``.
    """
    ipn = ipv4_to_long(F.col(ip_col))
    ev = events.withColumn("_ipn", ipn).withColumn("_ev_bucket", F.shiftright("_ipn", index.bits))
    side = F.broadcast(index.buckets) if index.broadcast else index.buckets
    joined = ev.join(
        side,
        (F.col("_ev_bucket") == F.col("_bucket"))
        & (F.col("_ipn") >= F.col("_rule_start"))
        & (F.col("_ipn") <= F.col("_rule_end")),
        "left",
    )
    matched = F.col("_rule_start").isNotNull()
    out = joined
    for name in ("country", "province", "city"):
        out = out.withColumn(name, F.when(matched, F.col(f"_rule_{name}")).otherwise(F.lit(UNKNOWN)))
    return out.drop("_ipn", "_ev_bucket", "_bucket", "_rule_start", "_rule_end",
                    "_rule_country", "_rule_province", "_rule_city")
