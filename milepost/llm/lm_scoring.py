"""Score whole documents with a gated recurrent (GRU) language model trained on the corpus.

Tokens are words split on ASCII whitespace, with A-Z lowercased, plus one end token per text. The network
predicts units: each frequent token has its own unit, and other words are pooled by their last two bytes.
Within a unit, a word's probability is proportional to its add-one smoothed count. Counts are exact and
cover the full vocabulary, which stays distributed: only a bounded set of the top words is broadcast.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    substring,
)

from milepost.llm.batches import as_bytes, slice_batches, split_words
from milepost.llm.frames import store, text_or_empty
from milepost.llm.gru import UnitLayout, Network
from milepost.storage import folders

END_TOKEN = b""
NUM_POOLS = 251
SLICES_PER_COUNT = 16
STREAM_BYTES = 16 << 20
WEIGHT_PARTS = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters."""

    word_units: int = 1024
    classes: int = 32
    hidden: int = 16
    window: int = 16  # number of steps for truncated backpropagation through time
    rounds: int = 4  # number of times task weights are averaged during the single epoch
    learning_rate: float = 0.03
    lexicon_words: int = (
        250_000  # maximum number of word counts to broadcast; the rest are joined
    )

    def __post_init__(self):
        if not 0 <= self.word_units < (1 << 16) - NUM_POOLS:
            raise ValueError(f"word_units must be below {(1 << 16) - NUM_POOLS}")


class Lexicon(NamedTuple):
    """The most frequent words with their counts and units, the unit of each pool, and each unit's add-one count."""

    words: pa.Array
    counts: np.ndarray
    units: np.ndarray
    pool_units: np.ndarray
    masses: np.ndarray


class Vocabulary(NamedTuple):
    """All training (word, count) rows, with distinct and total token counts. `least` is the lexicon's minimum count."""

    counts: DataFrame
    distinct: int
    total: int
    least: int
    lexicon: Lexicon


@dataclass(frozen=True)
class LanguageModel:
    """A trained model that can be saved and reused to score later batches of text on the same scale."""

    settings: TrainingConfig
    vocabulary: Vocabulary
    network: Network

    @classmethod
    def train(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageModel":
        """Train on every row of `docs`. Edge cases are handled as described in `score_documents`."""
        return _train(_select_texts(docs, lit(False)), config)[0]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load the model that `save` wrote to `path`."""
        payload = json.loads(folders.read_text_file(spark, f"{path}/model.json"))
        config = TrainingConfig(**payload["settings"])
        counts = spark.read.parquet(f"{path}/counts")
        vocabulary = _build_vocabulary(
            counts, payload["distinct"], payload["total"], config
        )
        network = Network(
            _build_layout(vocabulary.lexicon, config),
            np.array(payload["weights"], np.float32),
        )
        return cls(config, vocabulary, network)

    def save(self, path: str) -> None:
        """Write the model to the new folder `path`, which becomes visible only once the write is complete."""
        counts, distinct, total, _, _ = self.vocabulary
        spark = counts.sparkSession
        weights = self.network.weights.tolist()
        payload = {
            "settings": asdict(self.settings),
            "distinct": distinct,
            "total": total,
            "weights": weights,
        }

        def write_model(staging_path: str) -> None:
            counts.write.parquet(f"{staging_path}/counts")
            folders.write_text_file(
                spark, f"{staging_path}/model.json", json.dumps(payload)
            )

        folders.require_paths_absent(spark, path)
        folders.publish(spark, path, write_model)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the `score_documents` columns except `held_out`. Up to rounding, a score depends only on its text."""
        return _score_encoded_texts(
            _encode(_select_texts(docs, lit(True)), self.vocabulary.lexicon), self
        ).drop("held_out")


def score_documents(
    docs: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of `docs`.

    Every row that is not `held_out` is used for token counts and training. `score` is the model's log10
    probability of the whole text, and `base_score` is that of an add-one unigram baseline. `n_known`
    counts the tokens seen in training. The weights, and therefore `score`, vary slightly with input
    partitioning; the other columns do not.

    A null or empty text contains only the end token, and long texts are not truncated. A null `held_out`
    is treated as false. Null and duplicate ids are passed through, and duplicate rows are each counted.
    Ties between words for a unit are broken by byte order. Without training rows all counts are 0, and
    empty input produces empty output. Other columns are ignored.
    """
    model, encoded = _train(_select_texts(docs, held_out), config)
    return _score_encoded_texts(encoded, model)


def _select_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    held_out = coalesce(held_out, lit(False)).alias("held_out")
    return docs.select(
        col("doc_id").cast("long"), held_out, text_or_empty().alias("text")
    )


def _train(texts: DataFrame, config: TrainingConfig) -> tuple[LanguageModel, DataFrame]:
    """Train on the texts that are not held out, and return the model with all texts encoded as its units."""
    counts = store(
        _count_tokens(texts.filter("NOT held_out")),
        "token-counts",
        total=F.sum("count"),
    )
    vocabulary = _build_vocabulary(
        counts.frame, counts.rows, counts.metrics["total"] or 0, config
    )
    encoded = _encode(texts, vocabulary.lexicon)
    network = _fit(encoded.filter("NOT held_out"), vocabulary.lexicon, config)
    return LanguageModel(config, vocabulary, network), encoded


def _score_encoded_texts(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    counts, distinct, total, min_count, lexicon = model.vocabulary
    rare_df = encoded.select("row", explode("rare").alias("word"))
    rare_df = rare_df.join(counts.filter(col("count") < min_count), "word").groupBy(
        "row"
    )
    rare_df = rare_df.agg(
        F.count("*").alias("rare_known"),
        F.sum(log10(col("count") + 1)).alias("rare_evidence"),
    )
    log_count_sum = col("evidence") + coalesce("rare_evidence", lit(0.0))
    return (
        _add_context_scores(encoded.drop("rare"), model.network, lexicon.masses)
        .join(rare_df, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
            lit(total).cast("long").alias("train_tokens"),
            (log_count_sum - col("n_tokens") * math.log10(total + distinct + 1)).alias(
                "base_score"
            ),
            (log_count_sum + col("context")).alias("score"),
        )
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        words = split_words(batch["text"])
        tokens = pa.concat_arrays(
            [words.distinct.cast(pa.binary()), pa.array([END_TOKEN])]
        )
        return pa.table(
            {
                "word": tokens,
                "count": np.append(np.bincount(words.codes), batch.num_rows),
            }
        )

    def combine_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tables in batched(
            map(count_batch, slice_batches(batches)), SLICES_PER_COUNT
        ):
            totals = (
                pa.concat_tables(tables)
                .group_by("word", use_threads=False)
                .aggregate([("count", "sum")])
            )
            yield from totals.select(["word", "count_sum"]).to_batches(1 << 16)

    partial_counts = texts.select("text").mapInArrow(
        combine_counts, "word binary, count_sum long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count_sum").alias("count"))


def _build_vocabulary(
    counts: DataFrame, distinct: int, total: int, config: TrainingConfig
) -> Vocabulary:
    min_count = _min_lexicon_count(counts, config.lexicon_words)
    return Vocabulary(
        counts,
        distinct,
        total,
        min_count,
        _build_lexicon(counts, min_count, config.word_units),
    )


def _min_lexicon_count(counts: DataFrame, max_size: int) -> int:
    """Return the lowest count threshold that at most `max_size` distinct tokens reach.

    The histogram is safe to collect because N tokens have fewer than sqrt(2N) distinct counts.
    """
    histogram = (
        counts.groupBy(col("count").alias("level"))
        .count()
        .toArrow()
        .sort_by([("level", "descending")])
    )
    excluded_counts = histogram["level"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > max_size
    ]
    return int(excluded_counts[0]) + 1 if len(excluded_counts) else 1


def _build_lexicon(counts: DataFrame, min_count: int, word_units: int) -> Lexicon:
    """Build the lexicon, with the end token as the first word and units numbered by descending mass."""
    word, count = col("word"), col("count")
    top_words = counts.filter((count >= min_count) & (word != END_TOKEN)).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    suffixes = counts.groupBy(substring(word, -2, 2).alias("ending")).agg(
        F.sum(count + 1).alias("mass")
    )
    suffixes = {bytes(suffix): mass for suffix, mass in suffixes.collect()}

    words = pa.array([END_TOKEN, *top_words["word"].to_pylist()], pa.large_binary())
    word_counts = np.concatenate(
        [[suffixes.pop(END_TOKEN, 1) - 1], top_words["count"].to_numpy()]
    )
    n_unpooled = min(word_units + 1, len(words))
    pools = _assign_pools(words)
    pool_masses = np.bincount(
        _assign_pools(pa.array(suffixes, pa.large_binary())),
        list(suffixes.values()),
        NUM_POOLS,
    )
    pool_masses = pool_masses - np.bincount(
        pools[1:n_unpooled], word_counts[1:n_unpooled] + 1, NUM_POOLS
    )

    # Each pool reserves a count of one for out-of-vocabulary words.
    masses = np.concatenate([word_counts[:n_unpooled], pool_masses]) + 1.0
    order = np.argsort(-masses, kind="stable")
    unit_ids = np.argsort(order).astype(np.uint16)
    units = np.concatenate(
        [unit_ids[:n_unpooled], unit_ids[n_unpooled:][pools[n_unpooled:]]]
    )
    return Lexicon(words, word_counts, units, unit_ids[n_unpooled:], masses[order])


def _assign_pools(words: pa.Array) -> np.ndarray:
    suffixes = pc.binary_slice(words, -2, 1 << 30).dictionary_encode()
    pools = np.array(
        [
            int.from_bytes(suffix) % NUM_POOLS
            for suffix in suffixes.dictionary.to_pylist()
        ],
        np.int64,
    )
    return pools[suffixes.indices.to_numpy()]


def _encode(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Encode each text as units.

    `rare` lists the words missing from the lexicon, and `evidence` sums log10(count + 1) over the other tokens.
    """
    broadcast_lexicon = texts.sparkSession.sparkContext.broadcast(tuple(lexicon))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lexicon(*broadcast_lexicon.value)
        for batch in slice_batches(batches, size=4 << 20):
            words = split_words(batch["text"])
            indices = pc.index_in(words.distinct, lookup.words).fill_null(-1).to_numpy()
            units = np.where(
                indices >= 0,
                lookup.units[indices],
                lookup.pool_units[_assign_pools(words.distinct)],
            )
            log_counts = np.where(indices >= 0, np.log10(lookup.counts[indices] + 1), 0)

            stream = np.insert(units[words.codes], words.bounds[1:], lookup.units[0])
            lengths = np.diff(words.bounds) + 1
            rare_positions = np.flatnonzero((indices < 0)[words.codes])
            rare_bounds = np.searchsorted(rare_positions, words.bounds).astype(np.int32)
            rare_words = words.distinct.take(words.codes[rare_positions]).cast(
                pa.binary()
            )
            log_count_sums = np.bincount(
                words.owners(), log_counts[words.codes], batch.num_rows
            ) + np.log10(lookup.counts[0] + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": lengths,
                    "n_known": lengths - np.diff(rare_bounds) - (lookup.counts[0] == 0),
                    "evidence": log_count_sums,
                    "units": [
                        text_units.tobytes()
                        for text_units in np.split(stream, np.cumsum(lengths)[:-1])
                    ],
                    "rare": pa.ListArray.from_arrays(rare_bounds, rare_words),
                }
            )

    scalar_schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, evidence double"
    )
    encoded = texts.mapInArrow(
        encode_batches, f"{scalar_schema}, units binary, rare array<binary>"
    )
    return store(
        encoded.withColumn("row", monotonically_increasing_id()), "units"
    ).frame


def _build_layout(lexicon: Lexicon, config: TrainingConfig) -> UnitLayout:
    """Partition the units into classes with roughly equal sums of sqrt(mass)."""
    sqrt_masses = np.sqrt(lexicon.masses)
    classes = (
        (np.cumsum(sqrt_masses) - sqrt_masses) / sqrt_masses.sum() * config.classes
    ).astype(int)
    bounds = np.append(np.unique(classes, return_index=True)[1], len(classes))
    return UnitLayout(bounds, int(lexicon.units[0]), config.hidden)


def _fit(encoded: DataFrame, lexicon: Lexicon, config: TrainingConfig) -> Network:
    """Train for one epoch, using one shard of the texts per round."""
    network = Network.untrained(_build_layout(lexicon, config), lexicon.masses)
    for round_idx in range(config.rounds):
        shard = encoded.filter(col("row") % config.rounds == round_idx).select("units")
        network = _train_round(
            shard,
            network,
            config.window,
            config.learning_rate / math.sqrt(round_idx + 1),
        )
    return network


def _train_round(
    shard: DataFrame, network: Network, window: int, learning_rate: float
) -> Network:
    """Train one replica of the network per task and average the replicas, weighted by token count.

    The weight vector is split into parts, which Spark sums by key.
    """
    layout = network.layout
    initial_weights = network.weights

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = Network(layout, initial_weights.copy())
        n_tokens = 0
        for batch in slice_batches(batches, "units", STREAM_BYTES):
            stream = _to_unit_stream(batch)
            replica.train(stream, window, learning_rate)
            n_tokens += len(stream)
        if n_tokens:
            parts = np.array_split(
                np.append(replica.weights.astype(np.float64), 1) * n_tokens,
                WEIGHT_PARTS,
            )
            yield pa.record_batch(
                {
                    "part": range(WEIGHT_PARTS),
                    "sums": [part.tobytes() for part in parts],
                }
            )

    def sum_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            for part, sums in zip(batch["part"].to_pylist(), batch["sums"]):
                totals[part] += np.frombuffer(sums.as_py())
        if totals:
            yield pa.record_batch(
                {
                    "part": list(totals),
                    "sums": [sums.tobytes() for sums in totals.values()],
                }
            )

    schema = "part long, sums binary"
    parts = sorted(
        shard.mapInArrow(train_partition, schema)
        .repartition("part")
        .mapInArrow(sum_weights, schema)
        .collect()
    )
    if not parts:
        return network
    sums = np.frombuffer(b"".join(part.sums for part in parts))
    return Network(layout, (sums[:-1] / sums[-1]).astype(np.float32))


def _add_context_scores(
    encoded: DataFrame, network: Network, masses: np.ndarray
) -> DataFrame:
    """Replace `units` with `context`, the sum of log10(unit probability / unit mass) over each text."""
    layout, weights = network.layout, network.weights

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = Network(layout, weights)
        log_masses = np.log10(masses)
        for batch in slice_batches(batches, "units", STREAM_BYTES):
            stream, lengths = _to_unit_stream(batch), batch["n_tokens"].to_numpy()
            log_mass_sums = [
                log_masses[units].sum()
                for units in np.split(stream, np.cumsum(lengths)[:-1])
            ]
            context_scores = (
                replica.log_likelihoods(stream, lengths) / math.log(10) - log_mass_sums
            )
            yield batch.drop_columns("units").append_column(
                "context", pa.array(context_scores)
            )

    return encoded.mapInArrow(
        score_batches, encoded.drop("units").withColumn("context", lit(0.0)).schema
    )


def _to_unit_stream(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(as_bytes(batch["units"])), np.uint16)
