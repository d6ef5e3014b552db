"""Assign exact block quotas to shards as a global shuffle would, without shuffling the blocks.

Each tree node is a range of shards with a block count per source. Its left child samples its share of those blocks
without replacement (a multivariate hypergeometric sample), and its right child gets the remainder.

The sample is computed by recursively bisecting the sources, with one hypergeometric draw per step. A source needs
only the counts along its own bisection *path*, and all randomness comes from hashing the seed. Each source therefore
has its own row per node, rows stay consistent without coordination, and reruns and task retries are deterministic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.expressions import indices, let, uniform
from clickloom.operators.joins import join_summary
from clickloom.scratch import materialize

_LEVELS_PER_PASS = 6
_SWAP_STEPS = 24
# The acceptance rate is above 20%, so the probability of rejecting every proposal is below 1e-12.
_PROPOSALS = 128


def deal_blocks(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Assign blocks 0 to ``quota`` - 1 of every source to shards.

    Returns ``source_number``, ``block`` and ``shard``. Shard sizes differ by at most one block.
    """
    root = {"shard": 0, "width": shards, "first": 0}
    nodes = _add_tree_paths(quotas).withColumns(
        {name: F.lit(value).cast("long") for name, value in root.items()}
    )
    has_blocks = F.element_at("path", -1) > 0
    tasks = int(quotas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    children = F.inline(_split_node(seed))
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = nodes.filter(has_blocks).select("source_number", "quota", children)
        if level % _LEVELS_PER_PASS == 0:
            # Repartition explicitly: AQE would coalesce these small partitions, ignoring the fan-out that follows.
            nodes = materialize(nodes, "mix-nodes").repartition(
                min(tasks, 2**level), "shard", "source_number"
            )
    draw_range = F.sequence("first", F.col("first") + F.element_at("path", -1) - 1)
    block = permute_index(
        F.col("draw"), F.col("quota"), F.xxhash64(F.lit(seed), "source_number")
    ).alias("block")
    return (
        nodes.filter(has_blocks)
        .withColumn("draw", F.explode(draw_range))
        .select("source_number", block, "shard")
    )


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes among ``draws`` items drawn without replacement.

    Uses ratio-of-uniforms rejection sampling (Stadlober, 1989), whose cost does not grow with the counts.
    """
    success_rate = successes / population
    variance = (
        draws
        * success_rate
        * (1 - success_rate)
        * (population - draws)
        / F.greatest(population - 1, F.lit(1))
    )
    scale = 2 * F.sqrt(2 / math.e * (variance + 0.5)) + 3 - 2 * math.sqrt(3 / math.e)
    lower_bound = F.greatest(F.lit(0), draws + successes - population)
    upper_bound = F.least(successes, draws)
    mode = F.greatest(
        lower_bound,
        F.least(
            upper_bound, F.floor((draws + 1) * ((successes + 1) / (population + 2)))
        ),
    )

    def log_weight(outcome: Column) -> Column:
        cells = F.array(
            outcome,
            successes - outcome,
            draws - outcome,
            population - successes - draws + outcome,
        )
        return F.aggregate(
            cells, F.lit(0.0), lambda acc, count: acc - _log_factorial(count)
        )

    def propose(accepted: Column, attempt: Column) -> Column:
        u = uniform(key, attempt, F.lit(0))
        proposal = F.floor(
            draws * success_rate
            + 0.5
            + scale * (uniform(key, attempt, F.lit(1)) - 0.5) / u
        )

        def accept_or_reject(outcome: Column) -> Column:
            passes_ratio_test = 2 * F.log(u) <= log_weight(outcome) - log_weight(mode)
            return F.when(
                outcome.between(lower_bound, upper_bound),
                F.when(passes_ratio_test, outcome),
            )

        return F.coalesce(accepted, let(proposal, accept_or_reject))

    fixed_outcome = F.when(lower_bound == upper_bound, lower_bound)
    return F.coalesce(
        F.aggregate(F.sequence(F.lit(1), F.lit(_PROPOSALS)), fixed_outcome, propose),
        mode,
    )


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map an index through a keyed permutation of 0 to ``count`` - 1.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which is a bijection for any count.
    """

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), count) - position, count)
        return F.when(
            F.xxhash64(key, step, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_SWAP_STEPS)), index, swap_or_not)


def _log_factorial(count: Column) -> Column:
    """Compute log(count!) directly while the factorial fits in 64 bits, and with Stirling's series otherwise."""
    n = count.cast("double")
    series = (
        (n + 0.5) * F.log(n)
        - n
        + 0.5 * math.log(2 * math.pi)
        + (1 - 1 / (30 * n * n)) / (12 * n)
    )
    return F.when(count <= 20, F.log(F.factorial(count.cast("int")))).otherwise(series)


def _add_tree_paths(quotas: DataFrame) -> DataFrame:
    """Add each source's ``path``: the block total at each bisection level, from all sources down to its own quota."""
    depth = (quotas.agg(F.max("source_number")).first()[0] or 0).bit_length()
    steps = quotas.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(depth))))
    steps = steps.withColumn(
        "half", F.expr(f"shiftright(source_number, {depth} - step)")
    )
    totals = (
        steps.groupBy("step", "half").agg(F.sum("quota").alias("blocks")).hint("merge")
    )
    path = F.sort_array(F.collect_list(F.struct("step", "blocks")))["blocks"]
    return (
        join_summary(steps, totals, ["step", "half"])
        .groupBy("source_number", "quota")
        .agg(path.alias("path"))
    )


def _split_node(seed: int) -> Column:
    """Split a source's row into two child rows. The left gets the start of its draw range, and the right the rest."""
    shard, width, first, path = (
        F.col(name) for name in ("shard", "width", "first", "path")
    )
    left_width = F.shiftright(width, 1)
    depth = F.size(path) - 1

    def sample_level(left_path: Column, step: Column) -> Column:
        subtree = F.call_function(
            "shiftright", F.col("source_number"), depth - step - 1
        )
        is_lower = subtree % 2 == 0
        lower_total = F.when(is_lower, path[step + 1]).otherwise(
            path[step] - path[step + 1]
        )
        key = F.xxhash64(F.lit(seed), shard, width, step, F.shiftright(subtree, 1))
        sampler_args = F.array(path[step], lower_total, left_path[step], key)
        lower_draws = let(
            sampler_args,
            lambda args: sample_hypergeometric(*(args[i] for i in range(4))),
        )
        subtree_draws = let(
            lower_draws,
            lambda count: F.when(is_lower, count).otherwise(left_path[step] - count),
        )
        return F.array_append(left_path, subtree_draws)

    def make_row(**fields: Column) -> Column:
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def build_children(left_path: Column) -> Column:
        rest = F.zip_with(path, left_path, lambda total, sampled: total - sampled)
        right = make_row(
            shard=shard + left_width,
            width=width - left_width,
            first=first + left_path[depth],
            path=rest,
        )
        return F.array(
            make_row(shard=shard, width=left_width, first=first, path=left_path), right
        )

    left_blocks = F.call_function("div", path[0] * left_width, width)
    return let(
        F.aggregate(indices(depth), F.array(left_blocks), sample_level), build_children
    )
