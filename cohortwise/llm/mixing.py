"""Temperature-based sampling of a corpus's sources, using only DataFrame operations.

A source's weight is its share of all tokens raised to an exponent and then normalised: 1 keeps the original
distribution and 0 makes it uniform. The exponent is found by bisection. Each source then fills its weighted share
of the token budget from seeded permutations of its documents, and the samples are assigned to training blocks that
each contain the sources in those proportions.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, explode, lit, regexp_count, xxhash64

from cohortwise.functions.expressions import literal
from cohortwise.llm.columns import WORD_PATTERN, column, text_of
from cohortwise.operators.frames import derive_columns, project, summarize
from cohortwise.operators.joins import lookup_join, temp_column_name
from cohortwise.sources.storage import checkpoint

# Permute each source in shards so that no task sorts all of it. Only the shard totals share a window partition.
DOCUMENTS_PER_SHARD = 64
MAX_SHARDS = 65_536
# A single aggregation evaluates every midpoint that the next six bisection steps could need.
_BISECTIONS_PER_PASS = 6
_BISECTION_PASSES = 4


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for mixing a corpus.

    ``target_entropy`` is the minimum entropy of the weights, as a fraction of the uniform entropy. The distribution
    is flattened only as far as needed to reach it. If unset, the target is the corpus's entropy plus ``gap_closed``
    of its gap to the uniform entropy, which suits both balanced and skewed sources. ``max_epochs`` limits how often
    a source's tokens are used and takes precedence over the target, so a target of 1 flattens as far as the limit
    allows. ``budget_tokens`` defaults to the size of the corpus.
    """

    target_entropy: float | None = None
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_tokens: int = 65_536
    seed: int = 42
    gap_closed: float = 0.7

    def __post_init__(self):
        if not (0 <= (self.target_entropy or 0) <= 1 and 0 <= self.gap_closed <= 1):
            raise ValueError("target_entropy and gap_closed must lie between 0 and 1.")
        if (
            self.max_epochs <= 0
            or self.block_tokens < 1
            or (self.budget_tokens is not None and self.budget_tokens < 1)
        ):
            raise ValueError(
                "max_epochs, block_tokens and budget_tokens must be positive."
            )

    def least_entropy(self, corpus_entropy: float, uniform_entropy: float) -> float:
        """Return the target entropy, given the entropies of the corpus's source distribution and a uniform one."""
        if self.target_entropy is None:
            return corpus_entropy + self.gap_closed * (uniform_entropy - corpus_entropy)
        return self.target_entropy * uniform_entropy


def mixing_schedule(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    tokens_col: str | None = None,
) -> DataFrame:
    """Return one row each time a document is sampled, with ``block`` and ``slot`` giving the training order.

    The other columns are ``doc_id``, ``source``, ``n_tokens``, ``epoch`` (zero-based), the source's ``weight``, the
    ``exponent`` and ``doc_key``, a hash of the row's id, source and text. Words are counted as tokens unless
    ``tokens_col`` provides counts. Each source meets its quota to within half a document, and uses all its
    documents before repeating any.

    Null sources and ids are treated as ordinary values. Documents with no tokens are never sampled. Rows with the
    same id, source and text are sampled together, and ``n_tokens`` is their total. A budget that exceeds
    ``max_epochs`` times the corpus size raises ``ValueError``. Empty input returns no rows.
    """
    token_count = (
        column(tokens_col)
        if tokens_col
        else regexp_count(text_of(text_col), lit(WORD_PATTERN))
    )
    token_counts = docs.select(
        _doc_key(id_col, source_col, text_col).alias("doc_key"),
        column(id_col).alias("doc_id"),
        column(source_col).alias("source"),
        token_count.cast("bigint").alias("n_tokens"),
    )
    unique_docs = summarize(
        token_counts, ["doc_key", "doc_id", "source"], n_tokens="sum(n_tokens)"
    )
    unique_docs = checkpoint(unique_docs.filter("n_tokens > 0"))
    sources = checkpoint(
        summarize(
            unique_docs, ["source"], n_docs="count(*)", source_tokens="sum(n_tokens)"
        )
    )
    candidates = _with_offsets(
        lookup_join(unique_docs, source_weights(sources, mixture), ["source"]),
        mixture.seed,
    )

    # A sample's token midpoint gives its progress through the source's quota, which determines its block.
    samples = derive_columns(
        candidates, progress="(offset + n_tokens / 2) / (weight * budget)"
    ).filter("progress < 1")
    samples = derive_columns(
        samples, block=f"floor(progress * ceil(budget / {mixture.block_tokens}))"
    )
    order_by = f"xxhash64(doc_key, epoch, block, {mixture.seed}), doc_key, epoch"
    samples = derive_columns(
        samples, slot=f"row_number() OVER (PARTITION BY block ORDER BY {order_by}) - 1"
    )
    return samples.select(
        "doc_id",
        "source",
        "n_tokens",
        "epoch",
        "block",
        "slot",
        "weight",
        "exponent",
        "doc_key",
    )


def mix_documents(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    tokens_col: str | None = None,
) -> DataFrame:
    """Return each row as often as ``mixing_schedule`` samples it, with ``epoch``, ``block`` and ``slot`` appended."""
    key_col = temp_column_name("key")
    samples_col = temp_column_name("draws")
    sample_col = temp_column_name("draw")
    schedule = mixing_schedule(docs, mixture, id_col, source_col, text_col, tokens_col)
    doc_samples = summarize(
        schedule,
        ["doc_key", "doc_id"],
        draws="collect_list(struct(epoch, block, slot))",
    )
    keyed = docs.withColumn(key_col, _doc_key(id_col, source_col, text_col))
    mixed = lookup_join(
        keyed, doc_samples.toDF(key_col, id_col, samples_col), [key_col, id_col]
    ).withColumn(sample_col, explode(samples_col))
    return mixed.withColumns(
        {name: col(sample_col)[name] for name in ("epoch", "block", "slot")}
    ).drop(key_col, samples_col, sample_col)


def source_weights(sources: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Append ``exponent``, ``weight`` and the total ``budget`` to a table of ``source_tokens`` per source."""
    n_sources, total_tokens = sources.selectExpr(
        "count(*)", "coalesce(sum(source_tokens), 0)"
    ).first()
    budget = mixture.budget_tokens or total_tokens
    exponent = 1.0
    scale = float(total_tokens)
    if 0 < mixture.max_epochs * total_tokens < budget:
        raise ValueError(
            f"{total_tokens} tokens cannot fill a budget of {budget} in {mixture.max_epochs} epochs."
        )
    if n_sources > 1:
        target_entropy = mixture.least_entropy(
            _evaluate_exponents(sources, [1.0])[0].entropy, math.log(n_sources)
        )

        def exceeds_max_epochs(candidate: Row) -> bool:
            return budget * candidate.epochs_per_token > mixture.max_epochs * (
                1 + 1e-12
            )

        def can_increase_exponent(candidate: Row) -> bool:
            return (
                exceeds_max_epochs(candidate)
                or candidate.entropy >= target_entropy - 1e-12
            )

        lower, upper = _bisect_exponent(sources, can_increase_exponent)
        selected = (
            upper
            if exceeds_max_epochs(lower) or can_increase_exponent(upper)
            else lower
        )
        exponent = selected.exponent
        scale = selected.scale
    weight_expr = f"pow(source_tokens, {literal(exponent)}) / {literal(scale)}"
    return derive_columns(
        sources, exponent=literal(exponent), weight=weight_expr, budget=f"{budget}L"
    )


def _bisect_exponent(
    sources: DataFrame, predicate: Callable[[Row], bool]
) -> tuple[Row, Row]:
    """Return the mixture statistics just below and above the exponent in [0, 1] where ``predicate`` turns false."""
    start, stop = 0.0, 1.0
    for _ in range(_BISECTION_PASSES):
        low, high = 0, 2**_BISECTIONS_PER_PASS
        candidates = _evaluate_exponents(
            sources, [start + (stop - start) * step / high for step in range(high + 1)]
        )
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (
                (middle, high) if predicate(candidates[middle]) else (low, middle)
            )
        start, stop = candidates[low].exponent, candidates[high].exponent
    return candidates[low], candidates[high]


def _evaluate_exponents(sources: DataFrame, exponents: list[float]) -> list[Row]:
    """Return the weights' normaliser, entropy and maximum epochs per sampled token, in ascending exponent order."""
    exploded = project(
        sources,
        "source_tokens",
        exponent=f"explode(array({', '.join(map(literal, exponents))}))",
    )
    mixture_stats = summarize(
        derive_columns(exploded, mass="pow(source_tokens, exponent)"),
        ["exponent"],
        scale="sum(mass)",
        entropy="ln(sum(mass)) - sum(mass * ln(mass)) / sum(mass)",
        epochs_per_token="max(mass / source_tokens) / sum(mass)",
    )
    return sorted(mixture_stats.collect())


def _with_offsets(docs: DataFrame, seed: int) -> DataFrame:
    """Repeat each document per full or partial ``epoch`` and add its token ``offset`` within its source's stream."""
    samples = derive_columns(
        docs,
        epoch="explode(sequence(0, int(ceil(weight * budget / source_tokens)) - 1))",
    )
    samples = derive_columns(samples, lot=f"xxhash64(doc_key, epoch, {seed})")
    samples = derive_columns(
        samples,
        shard=f"pmod(lot, least(ceil(n_docs / {DOCUMENTS_PER_SHARD}), {MAX_SHARDS}))",
    )
    shard_keys = ["source", "epoch", "shard"]
    offset_expr = "sum(shard_tokens) OVER (PARTITION BY source, epoch ORDER BY shard) - shard_tokens"
    shards = project(
        summarize(samples, shard_keys, shard_tokens="sum(n_tokens)"),
        *shard_keys,
        shard_offset=offset_expr,
    )
    running_total = "sum(n_tokens) OVER (PARTITION BY source, epoch, shard ORDER BY lot, doc_id ROWS UNBOUNDED PRECEDING)"
    return derive_columns(
        lookup_join(samples, shards, shard_keys),
        offset=f"epoch * source_tokens + shard_offset + {running_total} - n_tokens",
    )


def _doc_key(id_col: str, source_col: str, text_col: str) -> Column:
    return xxhash64(
        column(id_col),
        column(source_col).isNull(),
        column(source_col),
        text_of(text_col),
    )
