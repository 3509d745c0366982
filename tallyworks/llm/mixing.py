"""Mix sources to target weights using entropy-balanced sampling rates, rounded to whole copies of documents."""

from collections.abc import Mapping, Sequence
from itertools import cycle

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyworks.llm.balancing import MAX_CONSTRAINTS, Targets, fit_sampling_rates
from tallyworks.llm.columns import pack_row, unpack_row, word_count
from tallyworks.llm.steps import with_running_total, hash_to_unit_interval, workspace
from tallyworks.operators.joins import skew_join
from tallyworks.sources.storage import materialize

SOURCE_WEIGHTS = (5, 2, 1)
MAX_COPIES = 3

GroupSizes = Mapping[str | None, float]


class CorpusInventory:
    """Per-document ``size`` (word count by default), computed once and materialized without the text.

    ``cell`` is the document's stratum: a struct of the ``columns`` to mix by, with null treated as a regular value.
    ``draw`` is a seeded hash of ``doc_id`` and ``text`` that makes rounding of the sampling rate deterministic.
    """

    def __init__(
        self,
        docs: DataFrame,
        columns: Sequence[str] = ("source",),
        size: Column | None = None,
        seed: int = 0,
    ):
        self.keys = {
            "cell": struct(*[col(name).cast("string").alias(name) for name in columns]),
            "draw": xxhash64(lit(seed), "doc_id", "text"),
        }
        size = (
            word_count("text") if size is None else coalesce(size.cast("long"), lit(0))
        )
        key_cols = [expr.alias(name) for name, expr in self.keys.items()]
        self.docs = docs
        self.rows = materialize(docs.select("doc_id", size.alias("size"), *key_cols))

    def group_sizes(self, column: str) -> dict[str | None, int]:
        """Return the total size for each value of ``column``, in code point order with nulls last."""
        sizes_df = self.rows.groupBy(col("cell")[column].alias("value")).agg(
            F.sum("size")
        )
        sizes = sizes_df.take(MAX_CONSTRAINTS + 1)
        if len(sizes) > MAX_CONSTRAINTS:
            raise ValueError(
                f"The column {column} has more than {MAX_CONSTRAINTS} values"
            )
        return dict(sorted(sizes, key=lambda row: (row.value is None, row.value)))


class DataMixture:
    """A sampling plan that sets the number of copies of each document so that groups reach their ``targets``.

    Every document gets ``floor(rate)`` copies, where the rate is set per cell. Documents with the lowest ``draw`` get
    one extra copy, up to the cutoff that brings the cell closest to its target size, so the rounding error is at most
    half a document. Rows with the same id and text count as one document and get the same number of copies. A document
    of size 0 is sampled at its cell's rate but does not contribute to the cell's size.
    """

    def __init__(
        self, inventory: CorpusInventory, targets: Targets, max_copies: int = MAX_COPIES
    ):
        self.inventory, self.targets = inventory, targets
        with workspace(inventory.rows.sparkSession) as ws:
            cell_sizes = ws.store(
                inventory.rows.groupBy("cell").agg(F.sum("size").alias("size"))
            )
            rates = ws.store(fit_sampling_rates(cell_sizes, targets, max_copies))
            draw_sizes = inventory.rows.groupBy("cell", "draw").agg(
                F.sum("size").alias("size")
            )
            cumulative_df = with_running_total(
                draw_sizes,
                ["cell"],
                hash_to_unit_interval(col("draw")),
                ["draw"],
                col("size"),
            )
            rounds_up = col("before") + col("size") / 2 < col("rate") % 1 * col("total")
            by_cell = skew_join(cumulative_df, rates, "cell").groupBy("cell", "rate")
            self._plan = materialize(
                by_cell.agg(F.max(when(rounds_up, col("draw"))).alias("last_draw"))
            )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        extra_copy = when(col("draw") <= col("last_draw"), 1).otherwise(0)
        return skew_join(df, self._plan, "cell").withColumn(
            "copies", (floor("rate") + extra_copy).cast("int")
        )

    def ledger(self) -> DataFrame:
        """Return ``doc_id``, ``cell``, ``size``, ``rate`` and ``copies`` for each input row."""
        return self._with_copies(self.inventory.rows).select(
            "doc_id", "cell", "size", "rate", "copies"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each input row repeated ``copies`` times and the input schema preserved."""
        packed_df = self._with_copies(
            pack_row(self.inventory.docs, **self.inventory.keys)
        )
        return unpack_row(
            packed_df.select("row", explode(array_repeat(lit(0), col("copies"))))
        )


def compute_capped_targets(
    sizes: GroupSizes,
    weights: GroupSizes,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
) -> GroupSizes:
    """Allocate ``share`` of the total size to groups by weight. Groups without a weight get a target of 0.

    Each target is capped at ``max_copies`` times the group's size. The excess is redistributed to the others by weight.
    """
    groups = [group for group in sizes if weights.get(group, 0) > 0]
    groups.sort(key=lambda group: sizes[group] / weights[group])
    remaining_weights = np.cumsum([weights[group] for group in reversed(groups)])[
        ::-1
    ].tolist()
    targets = dict.fromkeys(sizes, 0.0)
    remaining_size = share * sum(sizes.values())
    for group, remaining_weight in zip(groups, remaining_weights):
        targets[group] = min(
            float(max_copies * sizes[group]),
            remaining_size * weights[group] / remaining_weight,
        )
        remaining_size -= targets[group]
    return targets


def mix_sources(
    docs: DataFrame,
    weights: GroupSizes | Sequence[float] = SOURCE_WEIGHTS,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataMixture:
    """Build a weighted mixture of sources that totals ``share`` of the corpus word count.

    ``weights`` is either a mapping from source to weight, or a sequence cycled over the sources in code point order
    with nulls last. Null text counts as zero words, and empty input produces an empty mixture.
    """
    inventory = CorpusInventory(docs, seed=seed)
    sizes = inventory.group_sizes("source")
    weights = (
        weights if isinstance(weights, Mapping) else dict(zip(sizes, cycle(weights)))
    )
    return DataMixture(
        inventory,
        {"source": compute_capped_targets(sizes, weights, share, max_copies)},
        max_copies,
    )
