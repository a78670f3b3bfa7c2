"""Source mixing to target weights by Poisson resampling."""

from __future__ import annotations

from collections.abc import Mapping
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    count_if,
    create_map,
    element_at,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from ocellus.llm.corpus import (
    nest_original_columns,
    number_duplicates,
    store,
    materialize_with_metrics,
    stored_size,
    deterministic_uniform,
    text_or_empty,
)
from ocellus.operators.joins import lookup_join, get_shuffle_partitions
from ocellus.sources.scratch import release

# Beyond this many standard deviations from the mean, the tail probability is below double precision.
_POISSON_TAIL_SIGMAS = 9


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents so each source gets its target share of bytes, and return them in random order.

    ``weights`` need not be normalized. Unlisted sources are dropped, and the share of a source with no
    documents is redistributed to the others. By default, a source's weight is its size in bytes raised to
    ``exponent``: 1 preserves the input mix and 0 weights all sources equally. The expected output size is
    ``epochs`` times the input size.

    Each document appears a Poisson-distributed number of times, with its source's ``rate`` as the mean.
    Copies get a zero-based ``copy`` index, and the output is globally sorted by ``shuffle_key``. The copy
    count and shuffle key are derived from hashes of ``seed``, ID, source and text, so they do not depend on
    partitioning or retries. Rows with the same ID, source and text are numbered and sampled independently.
    A null source is treated as its own source, null or empty text counts as one byte, and empty input
    returns no rows.
    """
    if not all(0 <= value < inf for value in [epochs, *(weights or {}).values()]):
        raise ValueError("Weights and epochs must be finite and not negative.")
    row_hash = xxhash64(lit(seed), "doc_id", "source", text_or_empty()).alias(
        "identity"
    )
    rows = nest_original_columns(
        docs, _source_key(), row_hash, without=("rate", "copy", "shuffle_key")
    )
    is_duplicate = col("rows") > 1
    hash_stats, metrics = materialize_with_metrics(
        docs.groupBy(_source_key(), row_hash).agg(
            F.sum(stored_size()).alias("bytes"), F.count("*").alias("rows")
        ),
        repeated=count_if(is_duplicate),
    )
    if metrics["repeated"]:
        rows = _disambiguate_duplicates(
            rows, store(hash_stats.filter(is_duplicate).select("identity"))
        )
    distributions = _build_sampling_distributions(hash_stats, weights, exponent, epochs)
    release(hash_stats)

    uniform_sample = deterministic_uniform("identity")
    copies = (
        lookup_join(rows, distributions, "source_key")
        .withColumn(
            "count",
            col("least")
            + size(F.filter("cumulative", lambda prob: prob <= uniform_sample)),
        )
        .withColumn(
            "copy", explode(when(col("count") > 0, sequence(lit(0), col("count") - 1)))
        )
        .select(
            "row",
            "rate",
            "copy",
            deterministic_uniform("identity", "copy").alias("shuffle_key"),
        )
    )
    # Keys are uniform, so equal-width ranges give balanced partitions and avoid the sampling pass of a Spark sort.
    num_partitions = get_shuffle_partitions(docs)
    partitioned = copies.repartitionById(
        num_partitions, (col("shuffle_key") * num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shuffle_key").select(
        "row.*", "rate", "copy", "shuffle_key"
    )


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("name")).alias("source_key")


def _disambiguate_duplicates(df: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Give each duplicate row a unique ``identity`` so they do not all get the same copy count and partition."""
    numbered = number_duplicates(
        lookup_join(df, duplicate_keys, "identity", "left_semi"), "identity"
    )
    rehashed = numbered.withColumn("identity", xxhash64("identity", "repeat")).drop(
        "repeat"
    )
    return lookup_join(df, duplicate_keys, "identity", "left_anti").union(rehashed)


def _build_sampling_distributions(
    sizes: DataFrame,
    weights: Mapping[str | None, float] | None,
    exponent: float,
    epochs: float,
) -> DataFrame:
    """Return the ``rate`` and Poisson CDF (``cumulative``, starting at ``least``) of each positive-weight source."""
    weight = F.pow("bytes", exponent) if weights is None else _source_weight(weights)
    sources = (
        sizes.groupBy("source_key")
        .agg(F.sum("bytes").alias("bytes"))
        .withColumn("weight", weight)
    )
    sources, totals = materialize_with_metrics(
        sources, bytes=F.sum("bytes"), weight=F.sum("weight")
    )

    bytes_per_weight = (
        epochs * totals["bytes"] / totals["weight"] if totals["weight"] else 0.0
    )
    rate = col("rate")
    half_width = _POISSON_TAIL_SIGMAS * (sqrt(rate) + 1)
    distributions = store(
        sources.filter(col("weight") > 0)
        .select(
            "source_key",
            (col("weight") * bytes_per_weight / col("bytes")).alias("rate"),
        )
        .withColumn("least", greatest(floor(rate - half_width), lit(0)))
        .withColumn(
            "cumulative", _poisson_cdf(rate, col("least"), ceil(rate + half_width))
        )
    )
    release(sources)
    return distributions


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    entries = [
        lit(item)
        for name, weight in weights.items()
        if name is not None
        for item in (name, float(weight))
    ]
    name = col("source_key.name")
    mapped_weight = try_element_at(
        create_map(*entries).cast("map<string,double>"), name
    )
    return when(name.isNull(), float(weights.get(None, 0))).otherwise(mapped_weight)


def _poisson_cdf(mean: Column, min_count: Column, max_count: Column) -> Column:
    """Compute a truncated Poisson CDF.

    Terms are computed relative to the first and normalized at the end to avoid underflow for large means.
    """

    def add_term(acc: Column, count: Column) -> Column:
        term = acc["term"] * mean / count
        sums = array_append(acc["sums"], element_at(acc["sums"], -1) + term)
        return struct(term.alias("term"), sums.alias("sums"))

    def normalize(acc: Column) -> Column:
        return transform(
            acc["sums"], lambda partial_sum: partial_sum / element_at(acc["sums"], -1)
        )

    initial = struct(lit(1.0).alias("term"), array(lit(1.0)).alias("sums"))
    return aggregate(sequence(min_count + 1, max_count), initial, add_term, normalize)
