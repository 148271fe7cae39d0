"""Group the grid cells where vessels stop into connected areas, such as harbours and anchorages.

Connected components are first labelled locally (the ``piece`` column) within square tiles of bounded size. Tiles
overlap by one cell, so local components that share a cell are linked. That much smaller graph is resolved with joins.
"""

from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    first,
    floor,
    row_number,
    sequence,
)

from wakeline.functions.positions import grid_cell, has_position
from wakeline.operators.components import reduce_to_stars
from wakeline.operators.lookup import Lookup
from wakeline.operators.points import stopped_points, with_finite_measures
from wakeline.sources.workspace import cut_lineage

# Cell side length in coordinate units, and tile side length in cells.
STOP_CELL_SIZE = 1000
TILE_CELLS = 256

_CELL = ["cell_x", "cell_y"]


def stop_areas(
    reports: DataFrame, cell_size: float = STOP_CELL_SIZE, tile_cells: int = TILE_CELLS
) -> DataFrame:
    """Count cells, stops and vessels per connected area of stop cells. Each area is identified by its minimum cell."""
    stops = with_finite_measures(stopped_points(reports)).filter(has_position())
    vessel_cells = cut_lineage(
        stops.groupBy(*grid_cell(cell_size), "vessel_id").count()
    )
    areas = Lookup.of(
        label_connected_cells(vessel_cells.select(_CELL).distinct(), tile_cells), _CELL
    )
    cell_counts = areas.table.groupBy("area").agg(count("*").alias("cells"))
    stop_stats = (
        areas.join_onto(vessel_cells)
        .groupBy("area")
        .agg(
            F.sum("count").alias("stop_count"),
            count_distinct("vessel_id").alias("vessels"),
        )
    )
    return cell_counts.join(stop_stats, "area").select(
        "area.*", "cells", "stop_count", "vessels"
    )


def label_connected_cells(cells: DataFrame, tile_cells: int = TILE_CELLS) -> DataFrame:
    """Label distinct cells with ``area``, the minimum cell of their 8-connected component (shared sides or corners)."""

    def explode_tile_indices(axis: str) -> Column:
        last_tile = floor(col(axis) / tile_cells)
        first_tile = ceil(col(axis) / tile_cells) - 1
        return explode(sequence(first_tile, last_tile))

    tiled = cells.withColumn("tile_x", explode_tile_indices("cell_x")).withColumn(
        "tile_y", explode_tile_indices("cell_y")
    )
    schema = (
        "cell_x bigint, cell_y bigint, piece struct<cell_x: bigint, cell_y: bigint>"
    )
    labelled = tiled.groupBy("tile_x", "tile_y").applyInArrow(
        _label_tile_components, schema
    )
    # Each cell belongs to at most four tiles, so the window partitions are small.
    window = Window.partitionBy(*_CELL).orderBy("piece")
    labelled = labelled.withColumns(
        {"parent": first("piece").over(window), "copy": row_number().over(window)}
    )
    labelled = cut_lineage(labelled)
    roots = reduce_to_stars(
        labelled.filter("piece != parent").select("piece", "parent").distinct()
    )
    resolved = labelled.filter("copy = 1").drop("parent").join(roots, "piece", "left")
    return resolved.select(*_CELL, coalesce("parent", "piece").alias("area"))


def _label_tile_components(tile: pa.Table) -> pa.Table:
    """Label each cell with the minimum cell of its connected component within the tile."""
    unvisited = set(zip(tile["cell_x"].to_pylist(), tile["cell_y"].to_pylist()))
    rows = []
    for seed in sorted(unvisited):
        frontier = {seed} & unvisited
        while frontier:
            unvisited -= frontier
            rows += [
                {"cell_x": x, "cell_y": y, "piece": dict(zip(_CELL, seed))}
                for x, y in frontier
            ]
            frontier = {
                (x + dx, y + dy)
                for x, y in frontier
                for dx, dy in product((-1, 0, 1), repeat=2)
            } & unvisited
    return pa.Table.from_pylist(rows)
