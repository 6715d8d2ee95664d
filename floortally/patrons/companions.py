"""Find groups of patrons who repeatedly start sessions at the same table together.

Start times are binned into slots of ``MEETING_GAP_SECONDS``. A *bucket* is one (table, slot) key. It
holds the arrivals in that slot and, flagged ``late``, those in the next slot. Every meeting falls
within one bucket and takes that bucket's date.

Only small buckets are self-joined directly. That join is quadratic in bucket size, so crowded buckets
use candidate pruning instead: two linked patrons have either also met in a small bucket, which
identifies the candidate pair, or shared crowded buckets on two dates, which is a selective join key.
Patrons with identical arrivals, such as a tour group, are deduplicated into one *party* for the search.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from floortally.functions.dates import start_of_day, add_seconds, second_of_day
from floortally.functions.formulas import named_exprs
from floortally.functions.predicates import is_carded, is_table_play
from floortally.metrics.dimensions import filter_identified_patrons
from floortally.operators.graphs import connected_components
from floortally.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    join_lookup,
    union_all,
)
from floortally.operators.ordered import with_preceding_aggregates
from floortally.rules import DEFAULT_RULES, HouseRules
from floortally.storage.workspace import materialize

MEETING_GAP_SECONDS = 300
DEVICE_SLOT_KEYS = ["devid", "slot"]
# Maximum crowded-bucket rows per patron to combine pairwise; patrons above it are treated as heavy hitters.
MAX_SEATS_COMBINED = 1000


def companion_groups(
    ratings: DataFrame,
    patrons: DataFrame,
    min_dates: int = 3,
    crowd_size: int = 32,
    rules: HouseRules = DEFAULT_RULES,
) -> DataFrame:
    """Return connected components of identified patrons, linking pairs who met on at least ``min_dates`` dates.

    Two patrons meet when they start at the same table within five minutes of each other. ``crowd_size``
    only selects the join strategy for each bucket; it does not affect the result.
    """
    if min_dates < 2:
        raise ValueError("a link needs meetings on at least two dates")
    sessions = ratings.filter(is_table_play(rules) & is_carded(rules)).filter(
        "devid IS NOT NULL AND starttime IS NOT NULL"
    )
    arrivals = materialize(filter_identified_patrons(_seats(sessions), patrons, rules))
    parties = materialize(_group_identical_patrons(arrivals, min_dates))
    representatives = parties.filter("ptnid = leader").drop("ptnid")
    deduplicated_arrivals = materialize(
        arrivals.join(parties.filter("ptnid <> leader"), "ptnid", "left_anti")
    )
    edges = materialize(
        _build_companion_edges(deduplicated_arrivals, min_dates, crowd_size)
    )
    companion_counts = (
        edges.selectExpr("stack(2, low, high, high, low) AS (asker, leader)")
        .join(representatives, "leader")
        .selectExpr("asker AS leader", "party_size AS others")
        .union(
            representatives.filter("self_linked AND party_size > 1").selectExpr(
                "leader", "party_size - 1 AS others"
            )
        )
        .groupBy("leader")
        .agg(*named_exprs(companions="sum(others)"))
        .join(connected_components(edges).toDF("leader", "component"), "leader", "left")
    )
    members = join_lookup(parties, companion_counts, "leader", "inner").withColumn(
        "group_id", coalesce("component", "leader")
    )
    group_sizes = members.groupBy("group_id").agg(*named_exprs(group_size="count(*)"))
    return join_lookup(members, group_sizes, "group_id").select(
        "ptnid", "group_id", "group_size", "companions"
    )


def _group_identical_patrons(arrivals: DataFrame, min_dates: int) -> DataFrame:
    """Group patrons with identical arrivals into parties.

    Return each patron with their party's smallest id, its size, and whether its members are linked to each other.
    """
    fingerprint_exprs = named_exprs(
        seats="count(*)",
        digest="bit_xor(xxhash64(devid, slot, late, arrival))",
        second_digest="bit_xor(xxhash64(arrival, late, slot, devid))",
        self_linked=f"size(collect_set(IF(late, NULL, date(slot)))) >= {min_dates:d}",
    )
    patrons = arrivals.groupBy("ptnid").agg(*fingerprint_exprs)
    keys = patrons.columns[1:]
    parties = patrons.groupBy(*keys).agg(
        *named_exprs(leader="min(ptnid)", party_size="count(*)")
    )
    return join_lookup(patrons, parties, keys).select(
        "ptnid", "leader", "party_size", "self_linked"
    )


def _seats(sessions: DataFrame) -> DataFrame:
    """Assign arrivals to buckets, keeping per patron and slot the one nearest the boundary between the two slots."""
    offset = f"{second_of_day('starttime')} DIV {MEETING_GAP_SECONDS} * {MEETING_GAP_SECONDS}"
    previous_slot = add_seconds("own_slot", -MEETING_GAP_SECONDS)
    return (
        sessions.groupBy(
            "ptnid",
            "devid",
            *named_exprs(own_slot=add_seconds(start_of_day("starttime"), offset)),
        )
        .agg(*named_exprs(first_start="min(starttime)", last_start="max(starttime)"))
        .selectExpr(
            "ptnid",
            "devid",
            f"stack(2, own_slot, false, last_start, {previous_slot}, true, first_start) AS (slot, late, arrival)",
        )
    )


def _build_companion_edges(
    arrivals: DataFrame, min_dates: int, crowd_size: int
) -> DataFrame:
    """Return one (``low``, ``high``) edge per pair of linked patrons."""

    def filter_frequent_pairs(*meetings: DataFrame) -> DataFrame:
        date_counts = (
            union_all(meetings)
            .groupBy("low", "high")
            .agg(*named_exprs(dates="count(DISTINCT met_on)"))
        )
        return date_counts.filter(col("dates") >= min_dates).drop("dates")

    buckets = arrivals.groupBy(*DEVICE_SLOT_KEYS).agg(
        *named_exprs(crowd="count(*)", all_late="bool_and(late)")
    )
    crowded_buckets = materialize(buckets.filter(col("crowd") > crowd_size))
    crowded_bucket_count = crowded_buckets.count()
    if crowded_bucket_count == 0:
        return filter_frequent_pairs(_find_meetings_in_small_slots(arrivals))

    crowded_buckets = broadcast_if_small(crowded_buckets, crowded_bucket_count)
    known_meetings = materialize(
        _find_meetings_in_small_slots(
            join_null_safe(arrivals, crowded_buckets, DEVICE_SLOT_KEYS, "left_anti")
        )
    )
    crowded_arrivals = materialize(
        join_null_safe(arrivals, crowded_buckets, DEVICE_SLOT_KEYS).filter(
            "NOT all_late"
        )
    )
    # Pairing a patron's arrivals is quadratic in their count; a direct join costs the sum of their bucket sizes.
    attendance_exprs = named_exprs(
        seats="count(*)",
        dates="count(DISTINCT CAST(slot AS date))",
        ever_present=f"count(*) > least(avg(crowd), {MAX_SEATS_COMBINED})",
    )
    attendance = materialize(crowded_arrivals.groupBy("ptnid").agg(*attendance_exprs))
    candidates = materialize(
        join_lookup(
            crowded_arrivals,
            attendance.filter(col("dates") >= min_dates),
            "ptnid",
            "inner",
        )
    )
    crowded_meetings = _find_meetings_of_known_pairs(
        known_meetings, crowded_arrivals, attendance
    ), _match_on_crowded_slot_pairs(candidates.filter("NOT ever_present"))
    return (
        filter_frequent_pairs(known_meetings, *crowded_meetings)
        .union(_build_heavy_hitter_edges(candidates, min_dates))
        .distinct()
    )


def _find_meetings_in_small_slots(arrivals: DataFrame) -> DataFrame:
    return _filter_meetings(
        _alias_join_side(arrivals, "one")
        .join(_alias_join_side(arrivals, "other"), DEVICE_SLOT_KEYS)
        .filter("one < other")
    )


def _find_meetings_of_known_pairs(
    known_meetings: DataFrame, crowded_arrivals: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Find each known pair's meetings in crowded buckets, joining from the patron with fewer arrivals in them."""
    pairs = known_meetings.select("low", "high").distinct()
    for side in ("low", "high"):
        pairs = join_lookup(
            pairs,
            attendance.selectExpr(f"ptnid AS {side}", f"seats AS {side}_seats"),
            side,
            "inner",
        )
    oriented_pairs = pairs.selectExpr(
        "IF(low_seats <= high_seats, low, high) AS one",
        "IF(low_seats <= high_seats, high, low) AS other",
    )
    return _filter_meetings(
        oriented_pairs.join(_alias_join_side(crowded_arrivals, "one"), "one").join(
            _alias_join_side(crowded_arrivals, "other"), [*DEVICE_SLOT_KEYS, "other"]
        )
    )


def _match_on_crowded_slot_pairs(arrivals: DataFrame) -> DataFrame:
    """Find meetings by self-joining on a composite key of two crowded buckets from different dates."""
    later_arrivals = arrivals.selectExpr(
        "ptnid",
        "devid AS next_devid",
        "slot AS next_slot",
        "struct(late, arrival) AS next_seat",
    )
    arrival_pairs = arrivals.join(later_arrivals, "ptnid").filter(
        "CAST(slot AS date) < CAST(next_slot AS date)"
    )
    next_bucket_keys = ["next_devid", "next_slot"]
    left, right = (
        _alias_join_side(
            arrival_pairs, side, *next_bucket_keys, f"next_seat AS {side}_next"
        )
        for side in ("one", "other")
    )
    return (
        left.join(right, DEVICE_SLOT_KEYS + next_bucket_keys)
        .filter(
            f"one < other AND {_meeting_condition('one_seat', 'other_seat')} AND {_meeting_condition('one_next', 'other_next')}"
        )
        .selectExpr(
            "one AS low",
            "other AS high",
            "explode(CAST(array(slot, next_slot) AS array<date>)) AS met_on",
        )
    )


def _build_heavy_hitter_edges(candidates: DataFrame, min_dates: int) -> DataFrame:
    """Build edges from crowded buckets alone for patrons with too many arrivals to combine pairwise.

    Candidate patrons are indexed, and those an arrival meets are encoded as a bitset of 64-bit words.
    Dates are counted bitwise and saturate at ``min_dates``, so only linked pairs are exploded into rows.
    """
    first_tables = candidates.groupBy("ptnid").agg(
        *named_exprs(first_table="min(devid)")
    )
    patron_indexes = materialize(
        with_preceding_aggregates(
            first_tables, [], ["first_table", "ptnid"], {"number": ("sum", "1L")}
        )
    )
    mark_expr = (
        f"IF(late, {add_seconds('arrival', -MEETING_GAP_SECONDS)}, arrival) AS mark"
    )
    presence_bits = candidates.join(patron_indexes, "ptnid").selectExpr(
        *DEVICE_SLOT_KEYS,
        "late",
        mark_expr,
        "number DIV 64 AS word",
        "shiftleft(1L, int(number % 64)) AS bit",
    )
    probes = candidates.filter("ever_present").selectExpr(
        *DEVICE_SLOT_KEYS, "late", mark_expr, "ptnid AS one", "0L AS bit"
    )

    # All first-slot arrivals meet each other. A late arrival meets those whose mark is at or after its own.
    partition_clause = f"PARTITION BY {', '.join(DEVICE_SLOT_KEYS)}, word"
    early_bits, late_bits = (
        f"bit_or(IF({condition}, bit, 0L)) OVER ({partition_clause} {{}})".format
        for condition in ("NOT late", "late")
    )
    order_clause = "ORDER BY mark, late DESC"
    met_expr = f"IF(late, {early_bits('')} ^ {early_bits(order_clause)}, {early_bits('')} | {late_bits(order_clause)}) AS met"
    # Element i of the counter array holds the bits that were set on more than i dates.
    counter_expr = f"""aggregate(collect_list(met), array_repeat(0L, {min_dates:d}),
        (tally, met) -> transform(tally, (bits, i) -> bits | (met & coalesce(get(tally, i - 1), -1L))))"""
    return (
        union_all(
            [
                presence_bits,
                join_lookup(
                    probes,
                    presence_bits.select(*DEVICE_SLOT_KEYS, "word").distinct(),
                    DEVICE_SLOT_KEYS,
                    "inner",
                ),
            ]
        )
        .selectExpr("one", "word", "date(slot) AS met_on", met_expr)
        .filter("one IS NOT NULL")
        .groupBy("one", "word", "met_on")
        .agg(*named_exprs(met="bit_or(met)"))
        .groupBy("one", "word")
        .agg(*named_exprs(linked=f"element_at({counter_expr}, -1)"))
        .filter("linked <> 0")
        .selectExpr(
            "one",
            "word",
            "explode(filter(sequence(0, 63), bit -> getbit(linked, bit) = 1)) AS bit",
        )
        .join(patron_indexes, expr("number = 64 * word + bit AND ptnid <> one"))
        .selectExpr("least(one, ptnid) AS low", "greatest(one, ptnid) AS high")
    )


def _alias_join_side(arrivals: DataFrame, side: str, *extra_exprs: str) -> DataFrame:
    return arrivals.selectExpr(
        *DEVICE_SLOT_KEYS,
        f"ptnid AS {side}",
        f"struct(late, arrival) AS {side}_seat",
        *extra_exprs,
    )


def _filter_meetings(arrival_pairs: DataFrame) -> DataFrame:
    return arrival_pairs.filter(
        _meeting_condition("one_seat", "other_seat")
    ).selectExpr(
        "least(one, other) AS low",
        "greatest(one, other) AS high",
        "CAST(slot AS date) AS met_on",
    )


def _meeting_condition(left: str, right: str) -> str:
    """Return a SQL predicate for whether two arrivals in a bucket meet. Two late arrivals belong to the next bucket."""
    gap = f"abs({left}.arrival - {right}.arrival)"
    return f"NOT ({left}.late AND {right}.late) AND {gap} <= INTERVAL {MEETING_GAP_SECONDS} SECONDS"
