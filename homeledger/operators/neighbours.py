"""Exact k-nearest-neighbour search over prior events, within a radius and a time window.

A self-join of all events within the radius would be quadratic in event density. Instead:

* For each location and day, only the ``k`` events with the smallest ids are kept as candidates.
* Dense grid cells are subdivided until each cell's events fit in a single task.
* Each event first searches its own cell. The top ``k`` results give an upper bound on distance.
* It then probes other cells, nearest first, only while one of them could improve on that bound.

Both the cell size and the bound shrink as density rises. The fraction of events that probe other
cells therefore stays roughly constant, as does the shuffle volume per event.
"""

from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
)

from homeledger.functions.geo import (
    BoundingBox,
    HierarchicalGrid,
    min_distance_to_box_m,
)
from homeledger.operators.cell_search import ROUNDING_TOLERANCE_M, search_cell
from homeledger.operators.joins import broadcast_if_small, lookup, semi_join
from homeledger.operators.ranking import top_per_group
from homeledger.operators.selection import union_by_name
from homeledger.session import share_package_with_workers
from homeledger.workspace import (
    MaterializedTable,
    materialize,
    materialize_counted,
    materialize_sized,
    materialize_and_clean_up,
)

DENSE_CELL_THRESHOLD = 8192
# Queries against one cell are hashed into buckets of about this size, each cogrouped separately.
LOT_VISITORS = 16_384

_SITE_KEYS = ["latitude", "longitude", "day"]
# A period spans one time window. A cell holds its grid square's events for that period and the
# previous one.
_CELL_KEYS = ["cell_row", "cell_column", "period"]

# Grid squares are one radius high at level 0 and sixteen at the coarsest level. Dense squares are
# split into a 4x4 grid. Squares at the finest level are micrometres wide and are never split.
_MIN_LEVEL = -4
_LEVELS_PER_SPLIT = 2
_MAX_LEVEL = 28
_LEVELS = range(_MIN_LEVEL, _MAX_LEVEL + 1, _LEVELS_PER_SPLIT)
# Grid level used as the join key between events and nearby cells.
_JOIN_LEVEL = -2

# Maximum cells probed per event in the first pass after its own cell. The limit grows by the same
# factor on each later pass.
_VISITS = 8

# Distances are rounded to metres, so the search radius is padded by this much to include all ties.
_DISTANCE_TOLERANCE_M = 0.6


@dataclass(frozen=True)
class PriorNeighbourSearch:
    """A search for the ``k`` nearest events 1 to ``window_days`` days before each event."""

    area: BoundingBox
    k: int
    radius_m: int
    window_days: int
    crowded_events: int = DENSE_CELL_THRESHOLD

    def run(self, events: DataFrame) -> DataFrame:
        """Return ``id, rank, distance_m, neighbour_id, neighbour_payload`` per event and neighbour.

        ``events`` must have a unique ``id``, a ``latitude`` and ``longitude`` within ``area``, an
        integer ``day`` and a ``payload``. Neighbours are ranked by distance in whole metres, with
        ties broken by id.
        """
        results = materialize_and_clean_up(
            events.sparkSession, lambda: self.answers(materialize(events))
        ).table
        return results.selectExpr(
            "id", "posexplode(best) AS (place, found)"
        ).selectExpr(
            "id",
            "place + 1 AS rank",
            "found.distance_m",
            "found.id AS neighbour_id",
            "found.payload AS neighbour_payload",
        )

    def answers(self, events: DataFrame) -> DataFrame:
        """Return each ``id``, its ``best`` neighbours and ``n_compared`` (distances computed)."""
        share_package_with_workers(events.sparkSession)
        candidates = materialize(
            top_per_group(events, _SITE_KEYS, ["id"], self.k, "n").drop("n")
        )
        periods = array(self._period, self._period + 1)
        cell_candidates = candidates.withColumn("period", explode(periods))
        cells_by_level = self._cells_by_level(cell_candidates)
        cell_candidates = self._placed(cell_candidates, cells_by_level).select(
            "id", *_SITE_KEYS, "payload", "cell"
        )
        cells = broadcast_if_small(
            materialize_sized(self._cells_by_square(cells_by_level))
        )

        initial_probes = self._placed(
            events.select("id", *_SITE_KEYS, self._period.alias("period")),
            cells_by_level,
        )
        search_state = self._visit(initial_probes, cell_candidates).withColumnsRenamed(
            {"cell": "home", "found": "best", "n_distances": "n_compared"}
        )
        probe_order = struct(self._best_possible.alias("best_possible"), "cell")
        is_unvisited = is_other_cell = col("cell") != col("home")
        result_dfs = []
        for pass_no in count(1):
            search_state = materialize(search_state)
            should_probe = self._may_hold_better & is_unvisited
            completed_df = search_state.join(cells, should_probe, "left_anti")
            result_dfs.append(completed_df.select("id", "best", "n_compared"))
            pending_probes = search_state.join(cells, should_probe).select(
                "id",
                *_SITE_KEYS,
                "home",
                "best",
                "n_compared",
                "cell",
                probe_order.alias("turn"),
            )
            nearest_probes = top_per_group(
                pending_probes, ["id"], ["turn"], _VISITS**pass_no, "n"
            )
            probes, n_probes = materialize_sized(nearest_probes.drop("n"))
            if not n_probes:
                return union_by_name(result_dfs)
            search_state = self._merged(self._visit(probes, cell_candidates))
            is_unvisited = is_other_cell & (probe_order > col("last_turn"))

    @property
    def _grid(self) -> HierarchicalGrid:
        return HierarchicalGrid(self.area, self.radius_m + _DISTANCE_TOLERANCE_M)

    @property
    def _period(self) -> Column:
        return floor(col("day") / self.window_days)

    def _square(self, level: int) -> dict[str, Column]:
        return {
            "cell_row": self._grid.row(col("latitude"), level),
            "cell_column": self._grid.column(col("longitude"), level),
        }

    def _cells_by_level(self, candidates: DataFrame) -> dict[int, MaterializedTable]:
        """Return the leaf cells at each grid level, each with a ``cell`` id and its bounds.

        A cell with a single location is never split: it has at most ``k`` candidates per day
        across two periods.
        """
        cells_by_level = {}
        for depth, level in enumerate(_LEVELS):
            candidates = candidates.withColumns(self._square(level))
            cells = candidates.groupBy(_CELL_KEYS).agg(
                expr("count(*) AS n_members"),
                expr("min(id) AS least_id"),
                expr("min(latitude) AS south"),
                expr("max(latitude) AS north"),
                expr("min(longitude) AS west"),
                expr("max(longitude) AS east"),
                expr("min(day) AS first_day"),
                expr("max(day) AS last_day"),
            )
            should_split = f"""n_members > {self.crowded_events} AND {level < _MAX_LEVEL}
                AND (south < north OR west < east)"""
            cell_id = monotonically_increasing_id() * len(_LEVELS) + depth
            cells, counts = materialize_counted(
                cells.withColumn("cell", cell_id), n_split=should_split
            )
            cells_by_level[level] = MaterializedTable(
                cells.filter(f"NOT ({should_split})"),
                counts["n_rows"] - counts["n_split"],
            )
            if not counts["n_split"]:
                break
            dense_cells = MaterializedTable(
                cells.filter(should_split).select(_CELL_KEYS), counts["n_split"]
            )
            candidates = semi_join(candidates, dense_cells)
        return cells_by_level

    def _placed(
        self, events: DataFrame, cells_by_level: dict[int, MaterializedTable]
    ) -> DataFrame:
        """Assign each event to the leaf ``cell`` that contains it in its ``period``."""
        cell_cols = [f"cell_{depth}" for depth in range(len(cells_by_level))]
        for name, (level, (cells, n_cells)) in zip(cell_cols, cells_by_level.items()):
            cell_ids = MaterializedTable(
                cells.select(*_CELL_KEYS, col("cell").alias(name)), n_cells
            )
            events = lookup(
                events.withColumns(self._square(level)), cell_ids, _CELL_KEYS
            )
        return events.withColumn("cell", coalesce(*cell_cols)).drop(
            *cell_cols, *_CELL_KEYS
        )

    def _cells_by_square(
        self, cells_by_level: dict[int, MaterializedTable]
    ) -> DataFrame:
        """Explode each cell to one row per ``_JOIN_LEVEL`` grid square within the search radius."""
        grid = self._grid
        padded_radius = lit(self.radius_m + _DISTANCE_TOLERANCE_M)
        cells = union_by_name(
            [level_cells.table for level_cells in cells_by_level.values()]
        )
        for name, to_index, min_col, max_col, margin in [
            ("cell_row", grid.row, "south", "north", grid.degrees_north(padded_radius)),
            (
                "cell_column",
                grid.column,
                "west",
                "east",
                grid.degrees_east(padded_radius),
            ),
        ]:
            index_bounds = (
                to_index(bound, _JOIN_LEVEL)
                for bound in (col(min_col) - margin, col(max_col) + margin)
            )
            cells = cells.withColumn(name, explode(sequence(*index_bounds)))
        return cells

    @property
    def _best_possible(self) -> Column:
        """Lower bound on ``(distance_m, id)`` in a cell, from its bounding box and minimum id."""
        bounds = map(col, ["south", "north", "west", "east"])
        box_distance = (
            min_distance_to_box_m(col("latitude"), col("longitude"), *bounds)
            - ROUNDING_TOLERANCE_M
        )
        distance = floor(box_distance + 0.5).cast("int")
        return struct(distance.alias("distance_m"), col("least_id").alias("id"))

    @property
    def _may_hold_better(self) -> Column:
        """Join condition matching an event to the cells that could improve its ``best`` list."""
        kth_neighbour = get("best", self.k - 1)
        max_distance = coalesce(kth_neighbour["distance_m"], lit(self.radius_m))
        lat_margin = self._grid.degrees_north(max_distance + _DISTANCE_TOLERANCE_M)
        lon_margin = self._grid.degrees_east(max_distance + _DISTANCE_TOLERANCE_M)
        grid_keys = self._square(_JOIN_LEVEL)
        upper_bound = struct(
            *(kth_neighbour[name].alias(name) for name in ("distance_m", "id"))
        )
        return (
            (col("period") == self._period)
            & (col("cell_row") == grid_keys["cell_row"])
            & (col("cell_column") == grid_keys["cell_column"])
            & col("day").between(
                col("first_day") + 1, col("last_day") + self.window_days
            )
            & col("latitude").between(
                col("south") - lat_margin, col("north") + lat_margin
            )
            & col("longitude").between(
                col("west") - lon_margin, col("east") + lon_margin
            )
            & (self._best_possible["distance_m"] <= max_distance)
            & (kth_neighbour.isNull() | (self._best_possible < upper_bound))
        )

    def _visit(self, probes: DataFrame, candidates: DataFrame) -> DataFrame:
        """Search each probe's cell, adding the top ``k`` as ``found``, plus ``n_distances``."""
        n_buckets = ceil(F.count("*") / LOT_VISITORS).alias("n_lots")
        bucket_counts = broadcast_if_small(
            materialize_sized(probes.groupBy("cell").agg(n_buckets))
        )
        salted_probes = probes.join(bucket_counts, "cell").withColumn(
            "lot", expr("pmod(xxhash64(id), n_lots)")
        )
        salted_candidates = candidates.join(bucket_counts, "cell").selectExpr(
            "*", "explode(sequence(0, n_lots - 1)) lot"
        )
        salted_probes = salted_probes.drop("n_lots")
        salted_candidates = salted_candidates.drop("n_lots")
        neighbours_type = f"ARRAY<STRUCT<distance_m INT, {candidates.select('id', 'payload').schema.toDDL()}>>"
        output_schema = f"{salted_probes.schema.toDDL()}, found {neighbours_type}, n_distances BIGINT"
        search_params = {
            "k": self.k,
            "radius_m": self.radius_m,
            "window_days": self.window_days,
        }
        return (
            salted_probes.groupBy("cell", "lot")
            .cogroup(salted_candidates.groupBy("cell", "lot"))
            .applyInArrow(partial(search_cell, **search_params), output_schema)
            .drop("lot")
        )

    def _merged(self, probe_results: DataFrame) -> DataFrame:
        """Merge probe results into each event's ``best``, tracking progress in ``last_turn``."""
        merged_sql = "sort_array(concat(first(best), flatten(collect_list(found))))"
        return probe_results.groupBy("id", *_SITE_KEYS, "home").agg(
            expr(f"slice({merged_sql}, 1, {self.k}) AS best"),
            expr("first(n_compared) + sum(n_distances) AS n_compared"),
            expr("max(turn) AS last_turn"),
        )
