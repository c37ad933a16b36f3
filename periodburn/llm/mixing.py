"""Mix sources to target weights with exact word counts, using only native Spark expressions.

Each source gets a word budget and is repeated for as many full epochs as the budget allows. A final partial
epoch samples documents in pseudo-random hash order, up to the word where the distributed prefix sum reaches
the budget. Only ids and sizes are sorted. This produces one cutoff per source, which is applied to the texts
without a shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    md5,
    regexp_count,
    sequence,
    split,
    when,
    xxhash64,
)

from periodburn.llm.frames import WHITESPACE_CHARS, unique_column_name, text_or_empty
from periodburn.llm.ranges import with_prefix_sum
from periodburn.operators.joins import broadcast_join_if_small
from periodburn.sources.folders import materialize


@dataclass(frozen=True)
class MixConfig:
    """Source mixing configuration. ``weights`` must have the columns ``source`` and ``weight``.

    ``total_words`` (default: the corpus word count) is split among the sources in proportion to their weights.
    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to the others.

    A null source is treated like any other source. Sources with a missing, null or non-positive weight
    contribute nothing, and duplicate weight rows are summed. Null and blank texts have no words and are never
    sampled. Ids may be null or duplicated. Rows of a source with the same id and text are sampled together;
    if the cutoff falls on them, the remaining words are split between them, rounded down.
    """

    weights: DataFrame
    total_words: int | None = None
    max_epochs: int = 3
    seed: int = 0

    def allot(self, docs: DataFrame) -> DataFrame:
        """Return each row's word allocation.

        The columns are ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` (the number
        of words sampled).
        """
        sizes_df = self._sizes(docs)
        joined_df = broadcast_join_if_small(
            sizes_df, self._cuts(sizes_df), "source_key"
        )
        cutoff = col("cut")
        size = col("size")
        sampled_words = cutoff["epochs"] * size + _last_epoch_words(
            cutoff, col("draw"), size
        )
        return joined_df.select(
            "doc_id",
            "source",
            "size",
            coalesce(cutoff["source_size"], lit(0)).alias("source_size"),
            coalesce(cutoff["target"], lit(0.0)).alias("target"),
            coalesce(sampled_words, lit(0)).alias("taken"),
        )

    def draw(self, docs: DataFrame, epoch_column: str | None = "epoch") -> DataFrame:
        """Return the mixed corpus, with one row per sampled document and epoch, truncated at the cutoff."""
        key_col, cutoff_col, sample_col, epoch_col = (
            unique_column_name(docs, name)
            for name in ("source_key", "cut", "draw", "pass")
        )
        cutoffs_df = self._cuts(self._sizes(docs)).toDF(key_col, cutoff_col)
        non_blank_df = docs.filter(text_or_empty().rlike(f"[^{WHITESPACE_CHARS}]"))
        keyed_df = non_blank_df.withColumns(
            {key_col: _source_key(), sample_col: self._draw()}
        )
        cutoff = col(cutoff_col)
        sample_key = col(sample_col)

        at_cutoff = sample_key == cutoff["draw"]
        words_at_cutoff = _last_epoch_words(
            cutoff, sample_key, count_words(text_or_empty())
        )
        in_partial_epoch = (sample_key < cutoff["draw"]) | (
            at_cutoff & (words_at_cutoff > 0)
        )
        epochs = cutoff["epochs"] + in_partial_epoch.cast("long")
        repeated_df = broadcast_join_if_small(
            keyed_df, cutoffs_df, key_col, "inner"
        ).withColumn(epoch_col, explode(when(epochs > 0, sequence(lit(0), epochs - 1))))
        is_truncated = at_cutoff & (col(epoch_col) == cutoff["epochs"])
        text = when(
            is_truncated, _truncate_to_words(col("text"), words_at_cutoff)
        ).otherwise(col("text"))
        extra_columns = {epoch_column: col(epoch_col)} if epoch_column else {}
        return repeated_df.withColumns({"text": text, **extra_columns}).drop(
            key_col, cutoff_col, sample_col, epoch_col
        )

    def _draw(self) -> Column:
        return xxhash64(lit(self.seed), col("doc_id").cast("long"), text_or_empty())

    def _sizes(self, docs: DataFrame) -> DataFrame:
        derived_columns = {
            "source_key": _source_key(),
            "draw": self._draw(),
            "size": count_words(text_or_empty()),
        }
        return materialize(
            docs.select("doc_id", "source", "text")
            .withColumns(derived_columns)
            .drop("text")
        )

    def _cuts(self, sizes_df: DataFrame) -> DataFrame:
        """Return each non-empty source's full epoch count and the document at which its budget is exhausted."""
        sample_units_df = (
            sizes_df.filter("size > 0")
            .groupBy("source_key", "draw")
            .agg(F.sum("size").alias("size"))
        )
        cumulative_df = with_prefix_sum(
            sample_units_df,
            "before",
            col("size"),
            "draw",
            ["source_key"],
            totals_from=sizes_df,
        )
        budgets_df = self._targets(sizes_df).withColumn(
            "budget", F.round("target").cast("long")
        )
        return (
            broadcast_join_if_small(cumulative_df, budgets_df, "source_key", "inner")
            .withColumn("left", expr("budget % source_size - before"))
            .filter("left >= 0 AND left < size")
            .selectExpr(
                "source_key",
                "struct(source_size, target, budget DIV source_size AS epochs, draw, size, left) AS cut",
            )
        )

    def _targets(self, sizes_df: DataFrame) -> DataFrame:
        """Compute each source's target word count by water-filling.

        The number of words per unit of weight is increased until the sources below their cap make up the total.
        """
        positive_df = self.weights.filter("weight > 0 AND NOT isnan(weight)")
        weights_df = positive_df.groupBy(_source_key().alias("source_key")).agg(
            F.sum("weight").alias("weight")
        )
        sources_df = materialize(
            sizes_df.filter("size > 0")
            .groupBy("source_key")
            .agg(F.sum("size").alias("source_size"))
            .join(weights_df, "source_key", "left")
            .withColumn("weight", coalesce(col("weight").cast("double"), lit(0.0)))
        )
        max_words = col("source_size") * self.max_epochs
        weight = col("weight")
        scale = 0.0
        while True:
            is_capped = weight * scale >= max_words
            corpus_words, capped_words, uncapped_weight = sources_df.agg(
                F.sum("source_size"),
                F.sum(when(is_capped, max_words)),
                F.sum(when(~is_capped, weight)),
            ).first()
            total_budget = (
                corpus_words if self.total_words is None else self.total_words
            )
            next_scale = (
                (total_budget - (capped_words or 0)) / uncapped_weight
                if uncapped_weight
                else scale
            )
            if next_scale <= scale:
                return sources_df.withColumn(
                    "target", least(max_words.cast("double"), weight * scale)
                )
            scale = next_scale


def count_words(text: Column) -> Column:
    """Count the whitespace-delimited words in ``text``."""
    return regexp_count(text, lit(f"[^{WHITESPACE_CHARS}]+")).cast("long")


def _source_key() -> Column:
    """Return a non-null join key for ``source``, hashed to a fixed length so row counts bound the byte size."""
    return coalesce(md5(col("source").cast("string")), lit(""))


def _last_epoch_words(cutoff: Column, sample_key: Column, size: Column) -> Column:
    prorated_words = call_function(
        "div", cutoff["left"].cast("decimal(19, 0)") * size, cutoff["size"]
    )
    return (
        when(sample_key < cutoff["draw"], size)
        .when(sample_key == cutoff["draw"], prorated_words)
        .otherwise(0)
    )


def _truncate_to_words(text: Column, max_words: Column) -> Column:
    words_with_leading_whitespace = split(
        text, f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])"
    )
    return array_join(
        F.slice(words_with_leading_whitespace, 1, max_words.cast("int")), ""
    )
