"""Temperature mixing: resample sources to weights proportional to ``token share ** exponent``.

Exponent 1 keeps the original distribution and 0 makes it uniform. Each source's weight becomes a
token budget. Its documents are hashed into blocks, every epoch visits the blocks in a new order,
and the last epoch stops when the budget is reached. This needs only one cutoff per source, so the
documents themselves are only filtered and repeated, never sorted or grouped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shopstrata.errors import DataError
from shopstrata.llm.columns import AliasedTable, column, exclude_columns
from shopstrata.llm.words import WORD_PATTERN
from shopstrata.operators.ranking import add_running_totals
from shopstrata.session import SKEW_HANDLING_CONF, set_defaults
from shopstrata.sources.scratch import materialize

_BISECTION_PASSES, _HALVINGS_PER_PASS = 5, 6
_ROUNDING_TOLERANCE = 1e-12
_ADDED_COLUMNS = ("n_tokens", "weight", "epoch", "block", "position")


@dataclass(frozen=True)
class MixSettings:
    """Settings for flattening the source weights up to a target entropy or repetition limit.

    Attributes:
        target_entropy: Entropy of the weights, as a fraction of the uniform distribution's. At 1,
            only the repetition limit constrains the flattening.
        max_epochs: Maximum budget of a source, as a multiple of its token count.
        budget: Total tokens in the mixture. Defaults to the token count of the corpus.
        block_tokens: Approximate number of tokens per block.
        seed: Seed for block assignment and ordering.
    """

    target_entropy: float = 1.0
    max_epochs: float = 1.25
    budget: int | None = None
    block_tokens: int = 1 << 16
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 <= self.target_entropy <= 1
            or self.block_tokens < 1
            or (self.budget or 0) < 0
        ):
            raise ValueError(
                "need target_entropy from 0 to 1, block_tokens >= 1 and budget >= 0"
            )


@dataclass(frozen=True)
class Mixture:
    """Resampled rows, with the exponent and source weights that produced them.

    Attributes:
        sources: One row per ``source``, with its ``tokens``, ``weight`` and token ``budget``.
        rows: The input rows, once per time sampled, with ``n_tokens``, the source's ``weight``,
            zero-based ``epoch``, ``block`` and ``position``. Sorting by ``position`` (0 to 1)
            preserves each source's block order and interleaves the sources over the whole run.
    """

    exponent: float
    sources: DataFrame
    rows: DataFrame


def mix_sources(
    docs: DataFrame,
    settings: MixSettings = MixSettings(),
    source: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
    tokens: Column | None = None,
) -> Mixture:
    """Solve for the exponent and resample each source to within half a document of its budget.

    Null is treated as its own source. Null and empty texts have no tokens and are sampled with
    their block. A source without tokens has no weight and is dropped, so an empty table gives an
    empty mixture. Rows with the same id and text are kept or dropped together. Added columns
    overwrite input columns of the same name.

    Args:
        tokens: Each row's token count. Defaults to its word count.

    Raises:
        DataError: If even the original distribution would exceed the repetition limit.
    """
    set_defaults(docs.sparkSession, SKEW_HANDLING_CONF)
    n_tokens = (
        regexp_count(column(text), lit(WORD_PATTERN)) if tokens is None else tokens
    )
    rows = docs.select(
        struct(*map(column, exclude_columns(docs.columns, _ADDED_COLUMNS))).alias(
            "row"
        ),
        # Null struct fields compare equal, so wrapping the source makes the join key null-safe.
        struct(column(source).alias("source")).alias("key"),
        xxhash64(lit(settings.seed), column(doc_id), column(text)).alias("draw"),
        greatest(n_tokens.cast("long"), lit(0)).alias("n_tokens"),
    )
    doc_sizes = materialize(rows.drop("row"))
    totals = (
        doc_sizes.groupBy("key")
        .agg(F.sum("n_tokens").alias("tokens"))
        .where("tokens > 0")
    )
    exponent, budgets = _compute_token_budgets(materialize(totals), settings)
    plan = materialize(
        budgets.join(
            _compute_partial_epoch_cutoffs(doc_sizes, budgets, settings.seed),
            "key",
            "left",
        )
    )

    within_cutoff = struct(
        _block_sort_key("epochs", settings.seed).alias("turn"), "draw"
    ) <= col("cut")
    n_copies = (col("epochs") + zeroifnull(within_cutoff.cast("int"))).cast("int")
    sampled = rows.join(plan, "key").where(n_copies > 0)
    sampled = sampled.withColumn("epoch", explode(sequence(lit(0), n_copies - 1)))
    progress = col("epoch") + _epoch_fraction(_block_sort_key("epoch", settings.seed))
    total_epochs = col("epochs") + zeroifnull(_epoch_fraction(col("cut.turn")))
    sampled = sampled.withColumns(
        {"block": _block_id(), "position": progress / total_epochs}
    )
    sources = plan.select("key.source", "tokens", "weight", "budget")
    return Mixture(exponent, sources, sampled.select("row.*", *_ADDED_COLUMNS))


def resample_sources(
    docs: DataFrame,
    settings: MixSettings = MixSettings(),
    source: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows sampled by ``mix_sources``, repeats included, with only the input columns."""
    aliased = AliasedTable(docs)
    mixture = mix_sources(
        aliased.rows, settings, *map(aliased.name, (source, doc_id, text))
    )
    return aliased.restore(mixture.rows)


def _compute_token_budgets(
    totals: DataFrame, settings: MixSettings
) -> tuple[float, DataFrame]:
    """Return the exponent and each source's budget as full ``epochs`` plus a ``remainder``."""
    corpus_tokens = totals.agg(F.sum("tokens")).first()[0] or 0
    budget = corpus_tokens if settings.budget is None else settings.budget
    if corpus_tokens and budget > settings.max_epochs * corpus_tokens:
        raise DataError(
            f"{corpus_tokens} tokens cannot fill {budget} within {settings.max_epochs} epochs"
        )

    def exceeds_limits(exponent: Column) -> Column:
        mass = F.pow("tokens", exponent)
        entropy = log(F.sum(mass)) - F.sum(mass * log(mass)) / F.sum(mass)
        epochs = F.max(mass / col("tokens")) / F.sum(mass) * budget
        return (
            entropy > settings.target_entropy * log(count("*")) + _ROUNDING_TOLERANCE
        ) | (epochs > settings.max_epochs + _ROUNDING_TOLERANCE)

    exponent = _bisect_exponent(totals, exceeds_limits)
    mass = F.pow("tokens", exponent)
    weight = mass / (totals.agg(F.sum(mass)).first()[0] or 1)
    allocation = {"weight": weight, "budget": F.round(weight * budget).cast("long")}
    return exponent, totals.withColumns(allocation).select(
        "*",
        expr("budget div tokens").alias("epochs"),
        expr("budget % tokens").alias("remainder"),
        ceil(col("tokens") / settings.block_tokens).alias("blocks"),
    )


def _bisect_exponent(
    totals: DataFrame, exceeds_limits: Callable[[Column], Column]
) -> float:
    """Find the smallest exponent in [0, 1] for which the aggregate ``exceeds_limits`` is false.

    Entropy and repetition both decrease as the exponent grows. Sources are never collected to the
    driver; each pass over them evaluates every midpoint the next several bisections could need.
    """
    low = 0.0
    high = 1.0
    n_points = 1 << _HALVINGS_PER_PASS
    for _ in range(_BISECTION_PASSES):
        step = (high - low) / n_points
        grid = totals.withColumn("point", explode(sequence(lit(0), lit(n_points - 1))))
        exceeded = dict(
            grid.groupBy("point")
            .agg(exceeds_limits(low + col("point") * step))
            .collect()
        )
        if not exceeded.get(0):
            return low
        left, right = 0, n_points
        while right - left > 1:
            middle = (left + right) // 2
            left, right = (middle, right) if exceeded[middle] else (left, middle)
        low, high = low + left * step, low + right * step
    return high


def _compute_partial_epoch_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return each partial epoch's ``cut``: the last block sort key and document hash to include."""
    candidates = doc_sizes.join(budgets.where("remainder > 0"), "key").select(
        "key",
        "remainder",
        _block_sort_key("epochs", seed).alias("turn"),
        "draw",
        "n_tokens",
    )
    token_sum = F.sum("n_tokens").alias("size")
    blocks = materialize(candidates.groupBy("key", "remainder", "turn").agg(token_sum))
    leading_bits = shiftright("turn", 54)
    blocks = add_running_totals(
        blocks, ["key"], ["turn"], leading_bits, {"all": col("size")}
    )
    remaining = col("remainder") - col("all_before")
    cutoff_blocks = blocks.where(remaining.between(1, col("size"))).select(
        "key", "turn", remaining.alias("room")
    )

    block_docs = candidates.join(materialize(cutoff_blocks), ["key", "turn"])
    block_docs = block_docs.groupBy("key", "turn", "room", "draw").agg(token_sum)
    midpoint = (
        F.sum("size").over(Window.partitionBy("key").orderBy("draw")) - col("size") / 2
    )
    flagged = block_docs.withColumn("taken", when(midpoint <= col("room"), col("draw")))
    cutoff = struct("turn", F.max("taken").alias("draw")).alias("cut")
    return flagged.groupBy("key", "turn").agg(cutoff).drop("turn")


def _block_id() -> Column:
    return pmod("draw", "blocks")


def _block_sort_key(epoch_col: str, seed: int) -> Column:
    """Return the hash-based sort key that defines an epoch's permutation of the blocks."""
    return xxhash64(lit(seed), "key", col(epoch_col).cast("long"), _block_id())


def _epoch_fraction(sort_key: Column) -> Column:
    return sort_key / 2.0**64 + 0.5
