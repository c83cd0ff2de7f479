"""Document quality classifier that treats a document as a bag of passages, pooled with gated attention.

Executors split texts into passages and extract features. The model is trained on a bounded sample of the labelled
documents, and then scores every passage of every text without a shuffle. The text is its only input.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from recordloom.llm import attention, ragged
from recordloom.llm.words import (
    HASH_MULTIPLIERS,
    find_words,
    split_batches,
    to_byte_buffer,
    mix64,
    text_chunk_slices,
)
from recordloom.plans.lineage import materialize

PASSAGE_WORDS = 64
MAX_TRAINING_DOCUMENTS = 8000
MAX_TRAINING_PASSAGES = 150_000

# Classes for the byte frequency features. All other bytes share one extra class.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0xE0)),
    bytes(range(0xE0, 0x100)),
    *(character.encode() for character in " \n" + string.punctuation),
]
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_LENGTH_CLASSES = 16
_DISTANCE_CLASSES = 10
_WORD_BUCKETS = 32
_NUM_FEATURES = (
    len(_BYTE_CLASSES) + 1 + _LENGTH_CLASSES + 2 * _DISTANCE_CLASSES + _WORD_BUCKETS + 1
)
_SATURATION_LOGIT = 40


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_passages: int = MAX_TRAINING_PASSAGES,
    seed: int = 0,
) -> attention.AttentionModel:
    """Train a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label`` 0 or 1).

    Whole labelled documents are sampled in a random order determined by ``seed``, up to ``max_documents`` documents
    and ``max_passages`` passages. Null labels, conflicting labels and labels without a document are ignored, and a
    duplicate id counts once. If the sample contains only one class, every text gets that label as its score. If the
    sample is empty, every score defaults to 1.
    """
    texts = docs.select("doc_id", "text")
    valid_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .filter("label IN (0, 1)")
        .join(texts, "doc_id", "semi")
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    sampled_labels = (
        consistent_labels.withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    sampled_docs = texts.join(broadcast(sampled_labels), "doc_id").drop("doc_id")
    bags = materialize(
        sampled_docs.mapInArrow(
            _extract_feature_bags,
            "draw bigint, label double, size bigint, features binary",
        )
    )

    bag_sizes = (
        bags.groupBy("draw")
        .agg(F.max("size").alias("size"))
        .filter(col("size") <= max_passages)
    )
    within_limit = bag_sizes.withColumn(
        "so_far", F.sum("size").over(Window.orderBy("draw"))
    ).filter(f"so_far <= {max_passages}")
    grouped_bags = bags.join(broadcast(within_limit), ["draw", "size"], "semi").groupBy(
        "draw", "label", "size"
    )
    sample = (
        grouped_bags.agg(F.max("features").alias("features")).toArrow().sort_by("draw")
    )

    targets = sample["label"].to_numpy()
    if len(set(targets)) < 2:
        logit = _SATURATION_LOGIT if targets.all() else -_SATURATION_LOGIT
        return attention.init_model(
            np.zeros(_NUM_FEATURES),
            np.ones(_NUM_FEATURES),
            np.random.default_rng(seed),
            logit,
        )
    features = np.frombuffer(to_byte_buffer(sample["features"])[0], np.float16).reshape(
        -1, _NUM_FEATURES
    )
    return attention.fit(features, sample["size"].to_numpy(), targets, seed)


def quality_score(model: attention.AttentionModel, text: Column) -> Column:
    """Return the probability that a whole text has label 1. A null or empty text is scored as one empty passage."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for chunk in text_chunk_slices(texts):
            scores[chunk] = model.forward(*extract_passage_features(texts[chunk])).score
        # Round off floating-point noise, which depends on how the rows were batched.
        return pa.array(scores.round(9))

    return score(text)


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per passage, and the number of passages in each text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words. The features are normalized histograms
    of byte classes, word lengths, hashed words, and the distance to the previous occurrence of each word and bigram.
    """
    words = find_words(texts)
    word_counts = np.diff(words.bounds)
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    text_index = ragged.segment_ids(passage_counts)
    passage_index = ragged.concat_ranges(0, passage_counts)
    first_word = (
        words.bounds[text_index]
        + passage_index * word_counts[text_index] // passage_counts[text_index]
    )
    first_byte = np.where(
        passage_index == 0,
        words.byte_bounds[text_index],
        np.append(words.starts, 0)[first_word],
    )
    words_per_passage = np.diff(first_word, append=len(words.starts))
    bytes_per_passage = np.diff(first_byte, append=len(words.data))

    hashes = words.hashes()
    text_start = np.repeat(words.bounds[:-1], word_counts)
    previous_hashes = np.where(
        np.arange(len(hashes)) > text_start, np.roll(hashes, 1), 0
    )
    bigram_hashes = mix64(previous_hashes * HASH_MULTIPLIERS[0] + hashes)
    features = [
        _class_frequencies(
            np.frombuffer(words.data.translate(_CLASS_OF_BYTE), np.uint8),
            bytes_per_passage,
            len(_BYTE_CLASSES) + 1,
        ),
        _class_frequencies(
            np.minimum(words.ends - words.starts, _LENGTH_CLASSES) - 1,
            words_per_passage,
            _LENGTH_CLASSES,
        ),
        _class_frequencies(
            (hashes % _WORD_BUCKETS).astype(np.int64), words_per_passage, _WORD_BUCKETS
        ),
        _class_frequencies(
            _repeat_distance_classes(hashes, text_start),
            words_per_passage,
            _DISTANCE_CLASSES,
        ),
        _class_frequencies(
            _repeat_distance_classes(bigram_hashes, text_start),
            words_per_passage,
            _DISTANCE_CLASSES,
        ),
        words_per_passage[:, None] / PASSAGE_WORDS,
    ]
    return np.sqrt(np.hstack(features)).astype(np.float16), passage_counts


def _extract_feature_bags(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        features, passage_counts = extract_passage_features(batch["text"])
        bags = [
            bag.tobytes() for bag in np.split(features, np.cumsum(passage_counts)[:-1])
        ]
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "label": batch["label"],
                "size": passage_counts,
                "features": bags,
            }
        )


def _class_frequencies(
    classes: np.ndarray, sizes: np.ndarray, num_classes: int
) -> np.ndarray:
    flat_indices = np.repeat(num_classes * np.arange(len(sizes)), sizes) + classes
    counts = np.bincount(flat_indices, minlength=num_classes * len(sizes)).reshape(
        -1, num_classes
    )
    return counts / np.maximum(sizes, 1)[:, None]


def _repeat_distance_classes(hashes: np.ndarray, text_start: np.ndarray) -> np.ndarray:
    """Return the capped bit length of the distance to the previous equal hash in the same text, or 0 if there is none."""
    packed_keys = np.sort(hashes << 32 | np.arange(len(hashes), dtype=np.uint64))
    positions = (packed_keys & 0xFFFFFFFF).astype(np.int64)
    current, previous = positions[1:], positions[:-1]
    is_repeat = ~ragged.is_group_start(packed_keys >> 32)[1:] & (
        previous >= text_start[current]
    )
    classes = np.zeros(len(hashes), np.int64)
    classes[current[is_repeat]] = np.minimum(
        np.frexp((current - previous)[is_repeat])[1], _DISTANCE_CLASSES - 1
    )
    return classes
