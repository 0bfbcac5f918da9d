"""Discover and validate functional dependencies and keys from a table's data.

``X -> y`` holds when any two rows that are equal on the columns ``X`` (the LHS) are equal on ``y`` (the RHS).
Comparisons are null-safe, and duplicate rows have no effect. Dependencies are validated by grouping all rows on their
actual values; input rows are never collected to the driver.
"""

from collections.abc import Iterator, Mapping, Sequence
from copy import deepcopy
from functools import cache, partial, reduce
from itertools import batched, combinations, permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    desc,
    expr,
    getbit,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tablewright.functions.expressions import quoted
from tablewright.operators.column_sets import Candidates, CandidateDependency, members
from tablewright.operators.joins import SALT_COLUMN, Salting
from tablewright.operators.sizing import (
    coalesce_batches,
    coalesce_for_sketches,
    is_broadcastable,
    spread,
)
from tablewright.session import map_concurrently
from tablewright.sources.tables import values_table

Columns = tuple[str, ...]

# Column bitmasks are stored as 64-bit integers in Spark.
MAX_COLUMNS = 62

# Validation replicates each row once per candidate within its task; this caps the replication factor of a job.
CANDIDATES_PER_JOB = 64

# Grouping key for the rows that are compared when validating a candidate.
GROUP = ("group_hash", "lhs", "rhs", "lhs_values")

# One violating group refutes a candidate. Up to this many are inspected, since each may prune other candidates too.
GROUPS_PER_CANDIDATE = 128

# Each task searches for local counterexamples in blocks of this size, starting with the first rows of each block.
BLOCK_BYTES = 32 * 2**20
WARM_UP_ROWS = (2_000, 20_000)

# Local counterexamples only reduce validation work, so keeping just the largest agree sets does not change the result.
MAX_HINTS = 2**16

# Distinct counts are estimated with 2 ** 14 registers, for a standard error below 1%.
SKETCH_BITS = 14


class FunctionalDependency(NamedTuple):
    """A functional dependency ``lhs -> rhs``, with the ``lhs`` columns in schema order."""

    lhs: Columns
    rhs: str


def check_dependencies(
    df: DataFrame, dependencies: Mapping[Columns, Sequence[str]]
) -> DataFrame:
    """Return one row per dependency with its group, violating group and violating row counts, and whether it holds."""
    return reduce(
        DataFrame.unionByName,
        (
            _check_dependency(df, lhs, dependents)
            for lhs, dependents in dependencies.items()
        ),
    )


def _check_dependency(
    df: DataFrame, lhs: Columns, dependents: Sequence[str]
) -> DataFrame:
    value_counts = df.groupBy(*map(quoted, (*lhs, *dependents))).agg(
        count("*").alias("_rows")
    )
    violation_flags = expr(
        f"array({', '.join(f'NOT {_is_constant(quoted(name))}' for name in dependents)})"
    )
    groups = value_counts.groupBy(*map(quoted, lhs)).agg(
        F.sum("_rows").alias("_rows"), violation_flags.alias("_varies")
    )
    summary_exprs = [
        struct(
            lit(",".join(lhs)).alias("lhs"),
            lit(name).alias("rhs"),
            count("*").alias("n_groups"),
            expr(f"count_if(_varies[{i}]) AS violating_groups"),
            expr(
                f"coalesce(sum(_rows) FILTER (WHERE _varies[{i}]), 0) AS violating_rows"
            ),
        )
        for i, name in enumerate(dependents)
    ]
    summary = groups.agg(array(*summary_exprs).alias("verdicts")).select(
        inline("verdicts")
    )
    return summary.withColumn("holds", col("violating_groups") == 0)


def compute_attribute_closures(
    df: DataFrame, column_sets: Sequence[Columns]
) -> dict[Columns, Columns]:
    """Map each column set to all the columns it determines, including its own, in schema order."""
    masks = {columns: _columns_to_mask(df, columns) for columns in column_sets}
    lhs_by_rhs = _validate_candidates(
        df, Candidates.fixed(_all_columns_mask(df), masks.values())
    )
    return {
        columns: _mask_to_columns(
            df, sum(rhs for rhs in lhs_by_rhs if lhs in lhs_by_rhs[rhs])
        )
        for columns, lhs in masks.items()
    }


def discover_dependencies(df: DataFrame) -> list[FunctionalDependency]:
    """Find all minimal functional dependencies with a non-empty LHS of any size."""
    if len(df.columns) < 2:
        return []
    candidates = Candidates.minimal(
        _all_columns_mask(df), [1 << i for i in range(len(df.columns))]
    )
    lhs_by_rhs = _validate_candidates(df, candidates)
    dependencies = sorted(
        (lhs.bit_count(), lhs, rhs)
        for rhs, determinants in lhs_by_rhs.items()
        for lhs in determinants
    )
    return [
        FunctionalDependency(_mask_to_columns(df, lhs), *_mask_to_columns(df, rhs))
        for _, lhs, rhs in dependencies
    ]


def find_low_support_dependencies(
    df: DataFrame,
    dependencies: Sequence[FunctionalDependency],
    min_rows_per_value: float,
) -> list[FunctionalDependency]:
    """Return the dependencies averaging fewer than ``min_rows_per_value`` distinct rows per LHS value, by exact count."""
    if min_rows_per_value <= 1:
        return []
    column_sets = [tuple(df.columns), *{lhs for lhs, _ in dependencies}]
    counts = map_concurrently(
        df.sparkSession,
        lambda columns: df.select(*map(quoted, columns)).distinct().count(),
        column_sets,
    )
    distinct_counts = dict(zip(column_sets, counts))
    return [
        dependency
        for dependency in dependencies
        if distinct_counts[dependency.lhs] * min_rows_per_value > counts[0]
    ]


def find_candidate_keys(df: DataFrame) -> list[Columns]:
    """Find all minimal non-empty column sets that determine the whole row. There is always at least one."""
    return [_mask_to_columns(df, key) for key in _keys(df)]


def find_superkeys(df: DataFrame) -> DataFrame:
    """Return one row per superkey (any superset of a candidate key), as the array column ``columns``."""
    contains_key = " OR ".join(f"(id & {key}) = {key}" for key in _keys(df))
    return (
        _enumerate_column_masks(df)
        .filter(contains_key)
        .select(_mask_to_name_array(df, "id").alias("columns"))
    )


def enumerate_dependencies(df: DataFrame) -> DataFrame:
    """Return every column set ``lhs`` that determines other columns, with those columns in the array ``rhs``."""
    dependency_masks = [
        (_columns_to_mask(df, lhs), _columns_to_mask(df, [rhs]))
        for lhs, rhs in discover_dependencies(df)
    ]
    rhs_masks_sql = ", ".join(
        [
            "0L",
            *(f"IF((id & {lhs}) = {lhs}, {rhs}L, 0L)" for lhs, rhs in dependency_masks),
        ]
    )
    dependents_mask = expr(
        f"aggregate(array({rhs_masks_sql}), 0L, (so_far, gain) -> so_far | gain) & ~id"
    )
    determinants = (
        _enumerate_column_masks(df)
        .withColumn("gained", dependents_mask)
        .filter(col("gained") != 0)
    )
    return determinants.select(
        _mask_to_name_array(df, "id").alias("lhs"),
        _mask_to_name_array(df, "gained").alias("rhs"),
    )


def screen_dependencies(df: DataFrame) -> DataFrame:
    """Flag whether each ordered column pair is a candidate dependency, based on approximate distinct counts.

    ``lhs -> rhs`` holds when adding ``rhs`` does not increase the distinct count. The tolerance allows each estimate to
    be off by 5% or 2 values, so no true dependency is missed. This takes one scan and shuffles only sketches.
    """
    column_masks = [1 << i for i in range(len(df.columns))]
    distinct_counts = _estimate_distinct(
        df, column_masks + [x | y for x, y in combinations(column_masks, 2)]
    )
    rows = [
        (
            *_mask_to_columns(df, x),
            *_mask_to_columns(df, y),
            distinct_counts[x],
            distinct_counts[x | y],
        )
        for x, y in permutations(column_masks, 2)
    ]
    pairs = values_table(
        df.sparkSession,
        rows,
        "lhs string, rhs string, lhs_distinct bigint, pair_distinct bigint",
    )
    return pairs.withColumn(
        "is_candidate", 100 * col("pair_distinct") <= 111 * col("lhs_distinct") + 500
    )


def find_approximate_dependents(
    df: DataFrame,
    column_sets: Sequence[Columns],
    rhs_columns: Sequence[str],
    tolerance: float = 0.1,
) -> dict[Columns, Columns]:
    """Map each column set to the ``rhs_columns`` that it approximately determines.

    A column qualifies if adding it increases the set's estimated distinct count by at most the fraction ``tolerance``.
    """
    if not column_sets:
        return {}
    extended_masks = {
        _columns_to_mask(df, (*lhs, name))
        for lhs in column_sets
        for name in rhs_columns
    }
    distinct_counts = _estimate_distinct(
        df, [*extended_masks, *(_columns_to_mask(df, lhs) for lhs in column_sets)]
    )

    def is_approximate_dependent(lhs: Columns, name: str) -> bool:
        return (
            name not in lhs
            and distinct_counts[_columns_to_mask(df, (*lhs, name))]
            <= (1 + tolerance) * distinct_counts[_columns_to_mask(df, lhs)]
        )

    return {
        lhs: tuple(name for name in rhs_columns if is_approximate_dependent(lhs, name))
        for lhs in column_sets
    }


def _keys(df: DataFrame) -> list[int]:
    all_columns = _all_columns_mask(df)
    return sorted(
        _validate_candidates(df, Candidates.minimal(all_columns, [all_columns]))[
            all_columns
        ]
    )


def _validate_candidates(df: DataFrame, candidates: Candidates) -> dict[int, set[int]]:
    """Prune most candidates within blocks of rows, without a shuffle, then validate the rest on the full table."""
    local_agree_sets = df.mapInArrow(
        partial(_find_block_agree_sets, candidates), "agreement bigint"
    )
    largest_agree_sets = (
        local_agree_sets.distinct()
        .orderBy(desc(bit_count("agreement")), "agreement")
        .limit(MAX_HINTS)
    )
    candidates.refute(row.agreement for row in largest_agree_sets.collect())
    renamed_df = spread(df).toDF(*(f"c{i}" for i in range(len(df.columns))))
    column_masks = [1 << i for i in range(len(df.columns))]
    distinct_counts = (
        None if is_broadcastable(df) else _estimate_distinct(df, column_masks)
    )
    get_salting = cache(lambda column: Salting.measure(renamed_df, [column]))

    def compute_rhs_ranges(claims: Sequence[CandidateDependency]) -> DataFrame:
        """Compute RHS value ranges. Candidates with the same highest-cardinality LHS column share one shuffle."""
        by_column_index: dict[int, list[CandidateDependency]] = {}
        for candidate in claims if distinct_counts else ():
            by_column_index.setdefault(
                max(members(candidate.lhs), key=lambda i: distinct_counts[1 << i]), []
            ).append(candidate)
        shuffle_groups = {
            f"c{i}": group for i, group in by_column_index.items() if len(group) > 1
        }
        ungrouped = [
            candidate
            for candidate in claims
            if not any(candidate in group for group in shuffle_groups.values())
        ]
        range_dfs = [
            _find_suspect_groups(renamed_df, column, get_salting(column), group)
            for column, group in shuffle_groups.items()
        ]
        if ungrouped:
            range_dfs.append(
                _replicate_per_candidate(renamed_df, ungrouped).select(
                    *GROUP, "rhs_values", "rhs_values"
                )
            )
        return reduce(DataFrame.union, range_dfs).toDF(*GROUP, "low", "high")

    def find_agree_sets(claims: list[CandidateDependency]) -> list[int]:
        candidate_batches = batched(claims, CANDIDATES_PER_JOB)
        return [
            agree_set
            for batch in candidate_batches
            for agree_set in _find_counterexamples(
                renamed_df, compute_rhs_ranges(batch)
            )
        ]

    candidates.settle(find_agree_sets)
    return candidates.by_target


def _find_suspect_groups(
    df: DataFrame, column: str, salting: Salting, claims: Sequence[CandidateDependency]
) -> DataFrame:
    """Repartition once by a ``column`` common to every LHS, and validate the candidates within each partition.

    Returns the RHS value range of each violating group, and of each salt bucket of groups with a hot key.
    """
    replicated = _replicate_per_candidate(
        salting.scatter(df).repartition(column, SALT_COLUMN), claims, df.columns
    )
    min_max_exprs = F.min("rhs_values").alias("low"), F.max("rhs_values").alias("high")
    ranges = replicated.groupBy(*GROUP, column, SALT_COLUMN).agg(*min_max_exprs)
    return ranges.filter(salting.is_hot | (col("low") != col("high"))).select(
        *GROUP, "low", "high"
    )


def _find_counterexamples(df: DataFrame, rhs_ranges: DataFrame) -> list[int]:
    """Return the agree sets (constant columns) of a sample of each candidate's violating groups."""
    violations = (
        rhs_ranges.groupBy(*GROUP)
        .agg((F.min("low") != F.max("high")).alias("violates"))
        .filter("violates")
        .groupBy("lhs", "rhs", pmod("group_hash", lit(GROUPS_PER_CANDIDATE)))
        .agg(F.min("group_hash").alias("group_hash"))
        .collect()
    )
    if not violations:
        return []
    agree_set_sql = " + ".join(
        f"IF({_is_constant(name)}, {1 << i}L, 0L)" for i, name in enumerate(df.columns)
    )
    agree_sets = (
        _replicate_per_candidate(
            df, sorted({CandidateDependency(row.lhs, row.rhs) for row in violations})
        )
        .filter(
            f"group_hash IN ({', '.join(f'{row.group_hash}L' for row in violations)})"
        )
        .groupBy("group_hash", "lhs", "lhs_values")
        .agg(expr(agree_set_sql).alias("agreement"))
    )
    return [row.agreement for row in agree_sets.select("agreement").collect()]


def _replicate_per_candidate(
    df: DataFrame, claims: Sequence[CandidateDependency], columns: Sequence[str] = ()
) -> DataFrame:
    """Replicate each row once per candidate, adding its LHS values, RHS values and a group hash.

    The hash labels a group and lets the sort distinguish most groups with one comparison. Grouping still uses the
    actual values, so hash collisions are harmless.
    """

    def build_values_struct(side: str) -> str:
        values = (
            f"IF(({side} & {1 << i}L) != 0, {name}, NULL)"
            for i, name in enumerate(columns or df.columns)
        )
        return f"struct({', '.join(values)}) AS {side}_values"

    candidates_sql = ", ".join(
        f"struct({lhs}L AS lhs, {rhs}L AS rhs)" for lhs, rhs in claims
    )
    replicated = df.selectExpr("*", f"inline(array({candidates_sql}))").selectExpr(
        "*", build_values_struct("lhs"), build_values_struct("rhs")
    )
    return replicated.withColumn("group_hash", xxhash64("lhs", "lhs_values"))


def _is_constant(column: str) -> str:
    return f"(count({column}) = 0 OR count({column}) = count(*) AND min({column}) = max({column}))"


def _find_block_agree_sets(
    start: Candidates, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find agree sets in one partition, block by block. Candidates pruned by one block are skipped in later blocks."""
    candidates = deepcopy(start)
    for block in coalesce_batches(batches, BLOCK_BYTES):
        codes = np.stack([_factorize(column) for column in block.columns])
        for n_rows in sorted(
            {min(size, len(block)) for size in (*WARM_UP_ROWS, len(block))}
        ):
            candidates.settle(partial(_find_adjacent_agree_sets, codes[:, :n_rows]))
    yield pa.record_batch({"agreement": pa.array(candidates.agreements, pa.int64())})


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as integer codes that match Spark's equality semantics, with 0 for null.

    Dense ranking assigns one code to 0.0 and -0.0, and one code to all NaNs.
    """
    encoded = values.dictionary_encode()
    ranks = pc.rank(encoded.dictionary, tiebreaker="dense").cast(pa.uint32())
    return ranks.take(encoded.indices).fill_null(0).to_numpy()


def _find_adjacent_agree_sets(
    codes: np.ndarray, claims: Sequence[CandidateDependency]
) -> Iterator[int]:
    """Sort the rows by a hash of each candidate's LHS and yield the agree sets of adjacent rows with equal hashes."""
    column_masks = 1 << np.arange(len(codes))
    hash_multipliers = np.random.default_rng(0).integers(
        2**63, size=len(codes), dtype=np.uint64
    )
    for lhs, _ in claims:
        lhs_hashes = sum(codes[i] * hash_multipliers[i] for i in members(lhs))
        order = np.argsort(lhs_hashes)
        ties = np.flatnonzero(np.diff(lhs_hashes[order]) == 0)
        yield from np.unique(
            column_masks
            @ (codes.take(order[ties], axis=1) == codes.take(order[ties + 1], axis=1))
        ).tolist()


def _estimate_distinct(df: DataFrame, masks: Sequence[int]) -> dict[int, int]:
    """Estimate the distinct count of each column set with a HyperLogLog sketch.

    Each column is hashed once with its own seed, and the hashes are reused across sets.
    """
    column_hashes = [
        f"xxhash64({i}, {name}, {name} IS NULL) AS h{i}"
        for i, name in enumerate(map(quoted, df.columns))
    ]
    set_hashes = (" ^ ".join(f"h{i}" for i in members(mask)) for mask in masks)
    estimates = (
        f"hll_sketch_estimate(hll_sketch_agg({set_hash}, {SKETCH_BITS}))"
        for set_hash in set_hashes
    )
    return dict(
        zip(
            masks,
            coalesce_for_sketches(spread(df))
            .selectExpr(*column_hashes)
            .selectExpr(*estimates)
            .first(),
        )
    )


def _all_columns_mask(df: DataFrame) -> int:
    if len(df.columns) > MAX_COLUMNS:
        raise ValueError(
            f"Select at most {MAX_COLUMNS} columns; this table has {len(df.columns)}."
        )
    return 2 ** len(df.columns) - 1


def _enumerate_column_masks(df: DataFrame) -> DataFrame:
    return df.sparkSession.range(1, _all_columns_mask(df) + 1)


def _mask_to_name_array(df: DataFrame, mask_column: str) -> Column:
    return F.filter(lit(df.columns), lambda _, i: getbit(mask_column, i) == 1)


def _columns_to_mask(df: DataFrame, columns: Sequence[str]) -> int:
    return sum({1 << df.columns.index(name) for name in columns})


def _mask_to_columns(df: DataFrame, mask: int) -> Columns:
    return tuple(df.columns[i] for i in members(mask))
