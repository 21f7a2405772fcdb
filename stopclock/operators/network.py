"""Graph analysis of the rail network: stations linked by legs, journeys by knock-on delays."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    concat_ws,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
)

from stopclock.algorithms.components import with_component
from stopclock.algorithms.intervals import aggregate_slot_spans, with_session
from stopclock.algorithms.pagerank import pagerank
from stopclock.algorithms.paths import shortest_paths
from stopclock.algorithms.ranking import lower_median, with_running_total
from stopclock.functions import clock
from stopclock.operators.journeys import journey_rows, build_legs, measured_delay
from stopclock.operators.stops import is_served, filter_measured_arrivals
from stopclock.rules import LATE_THRESHOLD_MINUTES, STOP_TYPES
from stopclock.schemas import JOURNEY_KEY
from stopclock.session import broadcast_if_small, checkpoint, prepare_lookup_for_join

MIN_LEGS = 10
FIRST_DEPARTURE_HOUR = 6
TRANSFER_SECONDS = 300
KNOCK_ON_SECONDS = 900

_STATION_DAY_KEY = ["departure_date", "station_code"]
_ROWS_PER_SEGMENT = 1_000


def compute_station_pagerank(archive: DataFrame) -> DataFrame:
    """Compute each station's traffic-weighted PageRank ``score`` and leg counts out and in."""
    edges = checkpoint(
        _build_edges(archive).groupBy("src", "dst").agg(F.count("*").alias("weight"))
    )
    endpoints = edges.unpivot("weight", ["src", "dst"], "end", "station_code")
    traffic = (
        endpoints.groupBy("station_code")
        .pivot("end", ["src", "dst"])
        .sum("weight")
        .fillna(0)
        .toDF("station_code", "legs_out", "legs_in")
    )
    return traffic.join(pagerank(edges).toDF("station_code", "score"), "station_code")


def compute_shortest_travel_times(
    archive: DataFrame, min_legs: int = MIN_LEGS
) -> DataFrame:
    """Compute shortest paths between stations, weighting edges by median running time."""
    seconds = floor(
        clock.seconds_between("departure.actual_time", "arrival.actual_time")
    )
    duration_counts = (
        _build_edges(archive, "actual_time")
        .withColumn("seconds", seconds)
        .filter(col("seconds") > 0)
        .groupBy("src", "dst", "seconds")
        .count()
    )
    edges = (
        with_running_total(duration_counts, ["src", "dst"], ["seconds"], "count")
        .filter(col("key_total") >= min_legs)
        .groupBy("src", "dst")
        .agg(lower_median("seconds").alias("cost"))
    )
    return shortest_paths(edges).toDF(
        "from_station", "to_station", "run_seconds", "links"
    )


def delay_corridors(
    archive: DataFrame,
    min_legs: int = MIN_LEGS,
    late_threshold: int = LATE_THRESHOLD_MINUTES,
) -> DataFrame:
    """Group stations into corridors: connected sections with above-average late arrival rates."""
    sections = checkpoint(
        _build_edges(archive.withColumn("delay", measured_delay()), "delay")
        .filter(col("arrival.delay").isNotNull())
        .groupBy(least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
        .agg(
            F.count("*").alias("legs"),
            count_if(col("arrival.delay") > late_threshold).alias("late"),
        )
    )
    total_legs, total_late = sections.agg(F.sum("legs"), F.sum("late")).first()
    # Compare the rates by cross-multiplying, using decimals so the products cannot overflow.
    late, legs = (col(name).cast("decimal(19,0)") for name in ("late", "legs"))
    late_sections = sections.filter(
        (legs >= min_legs) & (late * total_legs > legs * total_late)
    )
    endpoints = with_component(late_sections, "src", late_sections).withColumn(
        "station_code", explode(array("src", "dst"))
    )
    is_source = col("station_code") == col("src")
    stations = checkpoint(
        endpoints.groupBy("component", "station_code").agg(
            count_if(is_source).alias("sections"),
            F.sum(when(is_source, col("late"))).alias("late"),
        )
    )
    corridors = stations.groupBy("component").agg(
        F.min("station_code").alias("corridor_id"),
        F.count("*").alias("corridor_stations"),
        F.sum("sections").alias("corridor_sections"),
        F.sum("late").alias("late_legs"),
    )
    members = stations.select("component", "station_code")
    return members.join(corridors, "component").drop("component")


def compute_earliest_arrivals(
    archive: DataFrame,
    start_station: str | None = None,
    start_hour: int = FIRST_DEPARTURE_HOUR,
    transfer_seconds: int = TRANSFER_SECONDS,
) -> DataFrame:
    """Compute the earliest actual arrival per station and day, and the fewest rides it takes.

    Trips start from ``start_station`` (the busiest by default) at ``start_hour`` local time. All
    days are searched together, and each iteration allows one more ride. An iteration boards only
    the departures made reachable by the previous one and shuffles only those journeys' arrivals.
    The search stops when there are no new boardings.
    """
    stop_times = checkpoint(_build_stop_times(archive))
    busiest_station, has_long_journeys = _collect_stop_stats(stop_times)
    origin = lit(busiest_station if start_station is None else start_station)

    # The first ride needs no transfer time, so subtract it from the initial arrival.
    start_time = clock.local_instant("departure_date", start_hour)
    arrivals = stop_times.filter(col("station_code") == origin).select(
        *_STATION_DAY_KEY,
        clock.add_seconds(start_time, -transfer_seconds).alias("arrival"),
    )
    best_arrivals = arrivals.limit(0).selectExpr(
        *_STATION_DAY_KEY, "arrival AS known", "0 AS rides"
    )
    is_earlier = col("known").isNull() | (col("arrival") < col("known"))
    is_same_station_day = (col("departure_date") == col("day")) & (
        col("station_code") == col("at")
    )
    is_reachable = col("departure") >= clock.add_seconds("reached", transfer_seconds)
    was_reachable = col("departure") >= clock.add_seconds("known", transfer_seconds)
    is_new_boarding = (
        is_same_station_day & is_reachable & ~was_reachable.eqNullSafe(True)
    )
    for rides in count():
        candidates = checkpoint(
            best_arrivals.unionByName(
                arrivals.select(*_STATION_DAY_KEY, "arrival"), allowMissingColumns=True
            )
            .groupBy(_STATION_DAY_KEY)
            .agg(*(F.min(name).alias(name) for name in ("arrival", "known", "rides")))
        )
        best_arrivals = candidates.select(
            *_STATION_DAY_KEY,
            least("arrival", "known").alias("known"),
            when(is_earlier, rides).otherwise(col("rides")).alias("rides"),
        )
        improved = (
            candidates.filter(is_earlier)
            .drop("rides")
            .toDF("day", "at", "reached", "known")
        )
        # Use semi joins; other join types would square Spark's size estimate on every iteration.
        frontier = broadcast_if_small(improved, improved.count())
        boardings = checkpoint(stop_times.join(frontier, is_new_boarding, "left_semi"))
        if not (boarding_count := boardings.count()):
            break
        boarded_stops = stop_times.join(
            broadcast_if_small(boardings, boarding_count),
            list(JOURNEY_KEY),
            "left_semi",
        )
        arrivals = _find_reachable_arrivals(boardings, boarded_stops, has_long_journeys)
    return best_arrivals.filter(col("station_code") != origin).toDF(
        *_STATION_DAY_KEY, "earliest_arrival", "rides"
    )


def _build_stop_times(archive: DataFrame) -> DataFrame:
    """Return journey rows with the actual ``arrival`` or ``departure`` time at served stops.

    Very long journeys are split into segments (``stretch``) to avoid sorting them in one partition.
    """
    served_at = when(is_served(), col("actual_time"))
    time_columns = {
        stop_type.lower(): when(col("stop_type") == stop_type, served_at)
        for stop_type in STOP_TYPES
    }
    segment = floor(col("place") / _ROWS_PER_SEGMENT).alias("stretch")
    rows = journey_rows(archive.withColumns(time_columns), *time_columns)
    return rows.select(*JOURNEY_KEY, segment, "stop_seq", "station_code", *time_columns)


def _collect_stop_stats(stop_times: DataFrame) -> Row:
    """Return the station with the most stop rows and whether any journey has multiple segments."""
    stations = stop_times.groupBy("station_code").agg(
        F.count("*").alias("calls"), F.max("stretch").alias("stretch")
    )
    busiest_station = min_by("station_code", struct(-col("calls"), "station_code"))
    return stations.agg(busiest_station, F.max("stretch") > 0).first()


def _find_reachable_arrivals(
    boardings: DataFrame, stop_times: DataFrame, has_long_journeys: bool
) -> DataFrame:
    """Return the arrivals in ``stop_times`` that follow a boarding on the same journey."""
    events = boardings.union(stop_times.filter(col("arrival").isNotNull()))
    first_boarding = F.min("departure")
    if has_long_journeys:
        # Carry the earliest prior boarding into each segment as a row with a null stop_seq.
        journey_window = Window.partitionBy(*JOURNEY_KEY).orderBy("stretch")
        prior_boarding = F.min(first_boarding).over(
            journey_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        carried_boardings = events.groupBy(*JOURNEY_KEY, "stretch").agg(
            prior_boarding.alias("departure")
        )
        events = events.unionByName(carried_boardings, allowMissingColumns=True)
    segment_window = Window.partitionBy(*JOURNEY_KEY, "stretch").orderBy(
        asc_nulls_first("stop_seq")
    )
    with_boarding_time = events.withColumn(
        "boarded_at", first_boarding.over(segment_window)
    )
    return with_boarding_time.filter(col("arrival") > col("boarded_at"))


def find_knock_on_chains(
    stops: DataFrame, max_gap_seconds: int = KNOCK_ON_SECONDS
) -> DataFrame:
    """Group late journeys into incidents, linked by late arrivals close in time at a station.

    To avoid a pairwise self-join, late arrivals are sessionized per station and each journey is
    linked to one representative of each of its sessions. The connected components are the same.
    """
    late_arrivals = checkpoint(
        filter_measured_arrivals(stops)
        .filter("is_late")
        .select(*JOURNEY_KEY, "station_code", "actual_time")
        # The date prefix gives linked journeys nearby IDs, so they usually share a partition.
        .withColumn("journey", concat_ws("_", "departure_date", "train_number"))
    )
    spans = aggregate_slot_spans(
        late_arrivals,
        ["station_code"],
        "actual_time",
        max_gap_seconds,
        F.min("journey").alias("member"),
    )
    session_window = Window.partitionBy("station_code", "session")
    representatives = with_session(spans, ["station_code"], max_gap_seconds).select(
        "station_code", "slot", F.min("member").over(session_window).alias("dst")
    )
    edges = (
        late_arrivals.withColumn(
            "slot", clock.time_slot("actual_time", max_gap_seconds)
        )
        .join(representatives, ["station_code", "slot"])
        .select(col("journey").alias("src"), "dst")
    )
    journeys = late_arrivals.groupBy("journey", *JOURNEY_KEY).agg(
        F.min("actual_time").alias("late_since")
    )
    members = checkpoint(with_component(journeys, "journey", edges))
    incidents = members.groupBy("component").agg(
        F.min(struct("late_since", "departure_date", "train_number")).alias("lead"),
        F.count("*").alias("incident_size"),
    )
    return members.join(prepare_lookup_for_join(incidents), "component").select(
        "departure_date",
        "train_number",
        col("lead.departure_date").alias("lead_date"),
        col("lead.train_number").alias("lead_train"),
        "incident_size",
    )


def _build_edges(archive: DataFrame, *columns: str) -> DataFrame:
    """Return legs as directed edges from ``src`` to ``dst``, excluding self-loops."""
    edges = build_legs(archive, *columns).withColumnsRenamed(
        {"from_station": "src", "to_station": "dst"}
    )
    return edges.filter(col("src") != col("dst"))
