"""Mix sources to target weights by repeating and thinning documents, in built-in expressions."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    floor,
    least,
    lit,
    map_from_arrays,
    posexplode,
    try_divide,
    try_element_at,
    when,
)

from millrace.errors import DefinitionError
from millrace.llm.columns import (
    named,
    packed,
    text_of,
    uniform,
    unpack_columns,
    split_words,
)
from millrace.operators.positions import with_position
from millrace.operators.skew import join_keys
from millrace.session import checkpoint_dataframe


def word_count(text_column: str = "text") -> Column:
    """The number of words between ASCII white space; 0 for null."""
    return F.size(split_words(text_of(text_column), string.whitespace)).cast("long")


@dataclass(frozen=True)
class Mixture:
    """How many tokens each source contributes to a training set.

    The sources share the budget by weight. A source's target stops at ``max_rate`` times its size,
    and what it cannot take is shared among the others. Each document is then taken as often as the
    whole part of its source's rate, and once more with the fraction as probability. That draw is a
    hash of the seed and the document, so reruns and retried tasks agree.

    Null is a source of its own. A null size is 0, and a source of size 0 is not taken. Repeated
    rows each count, with the same draw, and no rows give none. A document of any length is taken
    whole or not at all. New columns replace any of the same name. The documents are read twice and
    not shuffled, unless there are too many sources to broadcast their rates. There may be as many
    sources as documents: no step gathers them in one place.

    Attributes:
        weights: By source, with 0 for those not named; or a sequence that is dealt out again and
            again to the sources in order of their names, null last.
        budget: The size of the mix, as a multiple of the size of all documents.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_rate: float = 4.0
    seed: int = 0
    id_column: str = "doc_id"
    source_column: str = "source"

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_rate) < 0:
            raise DefinitionError(
                "a mixture needs weights, and none of its numbers is negative"
            )

    def plan(self, docs: DataFrame, size: Column) -> DataFrame:
        """Add ``size``, the ``source_size`` and ``target`` of the source, and ``copies``."""
        return unpack_columns(
            self._planned(docs, size), "size", "source_size", "target", "copies"
        )

    def mix(self, docs: DataFrame, size: Column) -> DataFrame:
        """Each row as often as it is taken, with the number of the ``copy``, from 0."""
        copies = posexplode(array_repeat(lit(True), "copies")).alias("copy", "taken")
        return unpack_columns(self._planned(docs, size).select("row", copies), "copy")

    def _planned(self, docs: DataFrame, size: Column) -> DataFrame:
        rows = packed(
            docs,
            id=named(self.id_column),
            source=named(self.source_column).cast("string"),
            size=coalesce(size.cast("long"), lit(0)),
        )
        sources = checkpoint_dataframe(
            rows.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        rows = join_keys(
            rows, self._with_targets(self._with_weights(sources)), "left", ["id"]
        )
        rate = coalesce(try_divide("target", "source_size"), lit(0.0))
        lucky = uniform(self.seed, col("id"), col("source"), col("size")) < rate % 1
        return rows.withColumn("copies", floor(rate).cast("int") + lucky.cast("int"))

    def _with_weights(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            listed = {
                name: float(w) for name, w in self.weights.items() if name is not None
            }
            names = lit(list(listed)).cast("array<string>")
            by_name = map_from_arrays(
                names, lit(list(listed.values())).cast("array<double>")
            )
            of_null = when(col("source").isNull(), float(self.weights.get(None, 0)))
            weight = coalesce(try_element_at(by_name, "source"), of_null, lit(0.0))
            return sources.withColumn("weight", weight)
        weight = lit([float(w) for w in self.weights])[col("turn") % len(self.weights)]
        ranked = with_position(sources, "source", position="turn")
        return checkpoint_dataframe(ranked.withColumn("weight", weight))

    def _with_targets(self, sources: DataFrame) -> DataFrame:
        """Raise the tokens per weight, sharing out what full sources leave, until none is left.

        Each pass adds up three numbers. It halves either the tokens that are still to be placed or
        the weight of the sources with room, so few passes are needed however many sources fill up.
        """
        size = col("source_size")
        weight = col("weight")
        limit, level = size * float(self.max_rate), 0.0
        while True:
            full = limit <= weight * level
            sums = sources.agg(
                F.sum(size), F.sum(when(full, size)), F.sum(when(~full, weight))
            )
            all_sizes, full_sizes, open_weight = (total or 0 for total in sums.first())
            tokens_left = all_sizes * self.budget - full_sizes * self.max_rate
            if not open_weight or tokens_left / open_weight <= level:
                break
            level = tokens_left / open_weight
        return sources.select(
            "source", size, least(limit, weight * level).alias("target")
        )
