"""Distance-weighted sums of nearby samples.

Samples are pre-aggregated per grid cell, and the spatial join runs on cells only. The work per
target is therefore bounded by the number of cells within the radius, regardless of sample density.

Daily series are not replicated for every pair of cells. Each cell's series is shuffled once to each
target block in range, where the weighted sums are computed for all days at once.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from heatrank.functions.geometry import (
    CENTRE,
    POINT_COORDS,
    CoordinateColumns,
    cube_id,
    cube_centre,
    cube_centre_coords,
)
from heatrank.operators.lookup import Lookup
from heatrank.operators.proximity import join_in_radius
from heatrank.operators.series import pack_days, series_keys, unpack_days

# Pickle this module's functions by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A block is 2^6 cells on a side, but no larger than a cube at COARSEST_BLOCK_LEVEL.
BLOCK_LEVELS = 6
COARSEST_BLOCK_LEVEL = 2

# Blocks with more targets than this are salted into parts of about this size.
PART_TARGETS = 2_000
BLOCK_PARTITION_KEYS = ("_block", "_part")


@dataclass(frozen=True)
class Kernel:
    """A smoothing kernel whose weight decays from 1 in the target's cell to 0 at ``radius_km``.

    Cells are the cubes at ``level``. ``name`` prefixes the kernel's input and output columns.
    """

    name: str
    radius_km: float
    level: int

    @property
    def cell(self) -> str:
        """Name of the cell id column."""
        return f"{self.name}_cell"

    @property
    def total(self) -> str:
        """Name of the column holding the weighted sum of the samples within the radius."""
        return f"{self.name}_total"

    @property
    def support(self) -> str:
        """Name of the column holding the sum of the sample weights."""
        return f"{self.name}_support"

    def cell_at(self, coords: CoordinateColumns) -> Column:
        """Return the cell id for ``coords``, or null if the coordinates are invalid."""
        cube = cube_id(coords.in_space(), self.level)
        return when(coords.is_on_globe(), cube).alias(self.cell)

    def block_of(self, cell_col: str) -> Column:
        """Return the id of the block containing a cell as ``_block``, or -1 for a null cell."""
        level = min(max(self.level - BLOCK_LEVELS, COARSEST_BLOCK_LEVEL), self.level)
        block_id = cube_id(cube_centre(col(cell_col), self.level), level)
        return coalesce(block_id, lit(-1)).alias("_block")

    def mean(self, prior: Column | float, prior_weight: float) -> Column:
        """Return the weighted mean, with ``prior`` as a pseudo-observation of ``prior_weight``."""
        return (col(self.total) + prior * prior_weight) / (
            col(self.support) + prior_weight
        )


class Neighbourhoods:
    """Weighted links from sample cells to nearby target cells, computed once from their sites."""

    def __init__(
        self, kernel: Kernel, sample_sites: DataFrame, target_sites: DataFrame
    ):
        def get_cell_centres(
            sites: DataFrame, id_col: str, coords: CoordinateColumns
        ) -> DataFrame:
            cell_ids = sites.select(col(kernel.cell).alias(id_col)).distinct()
            return cell_ids.select(
                id_col, *cube_centre_coords(col(id_col), kernel.level, coords)
            )

        pairs = join_in_radius(
            get_cell_centres(sample_sites, kernel.cell, POINT_COORDS),
            get_cell_centres(target_sites, "_target", CENTRE),
            kernel.radius_km,
        )
        weight = (1 - col("distance_km") / kernel.radius_km) ** 2
        self.kernel = kernel
        self._target_sites = target_sites
        self._links = Lookup(
            pairs.select(kernel.cell, "_target", weight.alias("_nearness"))
        )

    def with_sums(
        self,
        targets: DataFrame,
        samples: DataFrame,
        value: str,
        group_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Add the kernel's total and support from samples matching on ``group_cols``; 0 if none."""
        cell_col = self.kernel.cell
        total_col = self.kernel.total
        support_col = self.kernel.support
        cell_totals = (
            samples.dropna(subset=[cell_col, value])
            .groupBy(cell_col, *group_cols)
            .agg(F.sum(value).alias(total_col), count(value).alias(support_col))
        )
        # Co-locate neighbouring cells so each target's sums are partially aggregated map-side.
        block_id = self.kernel.block_of(cell_col)
        weight = col("_nearness")
        sums = (
            self._links.join(
                cell_totals.repartition(block_id, *group_cols),
                [cell_col],
                balanced=True,
            )
            .groupBy(col("_target").alias(cell_col), *group_cols)
            .agg(
                *(
                    F.sum(weight * col(name)).alias(name)
                    for name in (total_col, support_col)
                )
            )
        )
        return targets.join(sums, [cell_col, *group_cols], "left").fillna(
            0.0, [total_col, support_col]
        )

    def with_daily_sums(
        self, targets: DataFrame, samples: DataFrame, value: str, tasks: int
    ) -> DataFrame:
        """Like :meth:`with_sums` grouped by day, for targets and samples that are packed series.

        The total and support are returned as arrays aligned with each target's ``obs_date`` array.
        """
        kernel, cell_col = self.kernel, self.kernel.cell
        num_parts = ceil(count(lit(1)) / PART_TARGETS).alias("_parts")
        blocks = Lookup(
            self._target_sites.groupBy(kernel.block_of(cell_col)).agg(num_parts)
        )

        links = self._links.frame.repartition(tasks, cell_col)
        links_by_block = links.groupBy(cell_col, kernel.block_of("_target")).agg(
            collect_list(struct("_target", "_nearness")).alias("_links")
        )
        sources = self._cell_series(samples, value, tasks).join(
            links_by_block.hint("merge"), cell_col
        )
        sources = blocks.join(sources, ["_block"], balanced=True).select(
            "_block",
            explode(sequence(lit(0), col("_parts") - 1)).alias("_part"),
            "obs_date",
            "total",
            "support",
            "_links._target",
            "_links._nearness",
        )

        targets_with_block = targets.select("*", kernel.block_of(cell_col))
        salt = pmod(xxhash64(*series_keys(targets)), coalesce("_parts", lit(1)))
        salted_targets = blocks.join(
            targets_with_block, ["_block"], "left", balanced=True
        ).select("_block", salt.alias("_part"), *targets.columns)

        output_cols = (kernel.total, kernel.support)
        output_fields = [
            StructField(name, ArrayType(DoubleType())) for name in output_cols
        ]
        schema = StructType([*targets.schema, *output_fields])
        # Arrays that Spark infers to be null-free arrive in a narrower type than the declared one.
        arrow_schema = to_arrow_schema(schema)
        left, right = (
            df.repartition(tasks, *BLOCK_PARTITION_KEYS).groupBy(*BLOCK_PARTITION_KEYS)
            for df in (salted_targets, sources)
        )
        return left.cogroup(right).applyInArrow(
            lambda block_targets, block_sources: _sum_block(
                block_targets, block_sources, cell_col, output_cols
            ).cast(arrow_schema),
            schema,
        )

    def _cell_series(self, samples: DataFrame, value: str, tasks: int) -> DataFrame:
        """Return one packed series per cell, with the daily sum and count of its samples."""
        cell_col = self.kernel.cell
        valid_samples = samples.select(cell_col, "obs_date", value).where(
            col(cell_col).isNotNull()
        )
        daily_totals = (
            unpack_days(valid_samples.repartition(tasks, cell_col))
            .dropna(subset=[value])
            .groupBy(cell_col, "obs_date")
            .agg(F.sum(value).alias("total"), count(value).alias("support"))
        )
        return pack_days(daily_totals, [cell_col], "total", "support")

    def without_own(self, df: DataFrame, value: str) -> DataFrame:
        """Exclude each row's own ``value`` (leave-one-out), for targets that are also samples."""
        total_col = self.kernel.total
        support_col = self.kernel.support
        own_value = when(col(self.kernel.cell).isNotNull(), col(value))
        return df.withColumns(
            {
                total_col: col(total_col) - coalesce(own_value, lit(0.0)),
                support_col: col(support_col) - own_value.isNotNull().cast("double"),
            }
        )


def _sum_block(
    targets: pa.Table, sources: pa.Table, cell_col: str, names: Sequence[str]
) -> pa.Table:
    """Add the daily totals and supports to a block's targets, from the source cells in range."""
    target_days, target_offsets = _flatten_lists(targets["obs_date"])
    source_days, source_offsets = _flatten_lists(sources["obs_date"])
    days = np.union1d(target_days, source_days)
    source_values = np.zeros((len(sources), len(days), 2))
    value_indices = _parent_indices(source_offsets), np.searchsorted(days, source_days)
    source_values[value_indices] = np.column_stack(
        [_flatten_lists(sources[name])[0] for name in ("total", "support")]
    )

    link_targets, link_offsets = _flatten_lists(sources["_target"])
    order = np.argsort(link_targets, kind="stable")
    source_indices = _parent_indices(link_offsets)[order]
    weights = _flatten_lists(sources["_nearness"])[0][order]
    target_cells = targets[cell_col].fill_null(-1).to_numpy()
    link_starts, link_ends = (
        np.searchsorted(link_targets[order], target_cells, side)
        for side in ("left", "right")
    )

    sums = np.zeros((len(target_days), 2))
    day_indices = np.searchsorted(days, target_days)
    series = source_values.reshape(len(sources), 2 * len(days))
    for row in np.flatnonzero(link_ends > link_starts):
        link_slice = slice(link_starts[row], link_ends[row])
        target_slice = slice(target_offsets[row], target_offsets[row + 1])
        sums[target_slice] = (
            weights[link_slice] @ series[source_indices[link_slice]]
        ).reshape(-1, 2)[day_indices[target_slice]]

    result = targets.drop_columns(list(BLOCK_PARTITION_KEYS))
    for name, values in zip(names, sums.T, strict=True):
        result = result.append_column(
            name, pa.ListArray.from_arrays(target_offsets, values)
        )
    return result


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list offsets, converting dates to days since the epoch."""
    combined = lists.combine_chunks()
    values = combined.flatten()
    lengths = combined.value_lengths().to_numpy()
    numeric_values = values.view(pa.int32()) if values.type == pa.date32() else values
    return numeric_values.to_numpy(), np.cumsum(np.append(0, lengths), dtype=np.int32)


def _parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
