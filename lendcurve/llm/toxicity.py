"""Toxicity scoring with k-nearest neighbours, using exact TF-IDF cosine similarity.

A toxic text consists mostly of ordinary words, so neighbours found over the full vocabulary only
share its topic. The vocabulary is therefore limited to terms associated with the toxic label. Terms
are lowercased words and their prefix stems, so that inflections match. A final length term counts
all words, so a suspicious term carries less weight in a long text than in a short one.

The index holds a bounded sample of the labelled rows and is broadcast to the executors, so scoring
needs no shuffle. Document frequencies are computed over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    concat,
    count_if,
    exp,
    explode,
    greatest,
    left,
    lit,
    ln,
    rtrim,
    size,
    struct,
    when,
    xxhash64,
)

from lendcurve.llm.block_max import BlockMaxIndex
from lendcurve.llm.lookups import with_lookup
from lendcurve.llm.texts import (
    SLICE_BYTES,
    Terms,
    slice_by_size,
    row_key,
    text_or_empty,
    make_vectorized_udf,
    with_struct_fields,
)
from lendcurve.operators.joins import broadcast_keys_if_small
from lendcurve.sources.scratch import checkpoint_rows

STEM_CHARS = (4, 5, 6)

_TERM_COUNTS_SCHEMA = "array<struct<term int, count int>>"
_VOTE_SCHEMA = (
    "vote double, evidence array<struct<doc_id long, similarity double, toxic int>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Limits and hyperparameters for training."""

    # Maximum number of labelled ids to train on, sampled by a hash of the id.
    max_examples: int = 200_000
    # Minimum G-test statistic between a term and the label; 15.1 corresponds to p = 0.0001.
    min_association: float = 15.1
    min_odds_ratio: float = 8.0
    # Keep a term only if it ranks in the top N of some toxic example. Otherwise every
    # word of a toxic text with many near-duplicates would appear toxic.
    terms_per_example: int = 5
    # Scales the length term, so that length matters less than which terms occur.
    length_weight: float = 0.5
    neighbours: int = 15
    # Each neighbour's vote is weighted by its similarity raised to this power.
    sharpness: float = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A k-nearest-neighbours classifier over labelled examples, calibrated by Platt scaling."""

    settings: TrainingConfig
    vocabulary: list[str]
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    # Log odds of toxicity = slope * vote + intercept.
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on ``labels``, which has the columns ``doc_id`` and ``toxic`` (0 or 1).

        Labels with a null or no matching document are ignored; conflicts resolve to the maximum.
        Identical texts are deduplicated to their lowest id, and an id with several texts is indexed
        once. With no training examples, every score is 0.5.
        """
        examples = _select_training_examples(docs, labels, settings.max_examples)
        toxic_terms = _rank_toxic_terms(examples, settings)
        vocabulary = _select_top_terms(
            examples, toxic_terms, settings.terms_per_example
        )
        counts = term_counts(text_or_empty(), vocabulary)
        idf = _compute_idf(docs.select(counts.alias("counts")), len(vocabulary))
        idf[-1] *= settings.length_weight

        grouped = examples.select("doc_id", "toxic", counts.alias("counts")).groupBy(
            "doc_id"
        )
        deduplicated = grouped.agg(F.max(struct("toxic", "counts")).alias("vector"))
        vectors = checkpoint_rows(deduplicated.select("doc_id", "vector.*"))
        table = vectors.filter(size("counts") > 0).toArrow().sort_by("doc_id")
        rows, terms, weights = _build_tfidf_vectors(
            table["counts"].combine_chunks(), idf
        )
        index = BlockMaxIndex.build(rows, terms, weights, len(idf))
        ids = table["doc_id"].to_numpy()
        toxic = table["toxic"].to_numpy()
        model = cls(settings, vocabulary, idf, index, ids, toxic)

        held_out_vote = model._votes(docs.sparkSession, col("counts"), col("doc_id"))[
            "vote"
        ]
        # Repartition, as the vectors are so small that Spark would run every search in one task.
        partitioned = vectors.repartition(
            docs.sparkSession.sparkContext.defaultParallelism, "doc_id"
        )
        histogram = (
            partitioned.groupBy(F.round(held_out_vote, 3), "toxic").count().collect()
        )
        slope, intercept = _fit_platt_scaling(
            *np.array(sorted(histogram), float).reshape(-1, 3).T
        )
        return replace(model, slope=slope, intercept=intercept)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the whole text is toxic, and its ``evidence``.

        The evidence lists the nearest examples (``doc_id``, ``similarity``, ``toxic``), nearest
        first with ties broken by id. Only the text column is read. A text that is null, empty or
        has no vocabulary terms gets no evidence and the calibrated score for a zero vote.
        """
        counts = term_counts(text_or_empty(), self.vocabulary)
        votes = self._votes(docs.sparkSession, counts, lit(None).cast("long"))
        score = 1 / (1 + exp(-self.slope * votes["vote"] - self.intercept))
        evidence = votes["evidence"].alias("evidence")
        return with_struct_fields(docs, struct(score.alias("score"), evidence))

    def _votes(self, spark: SparkSession, counts: Column, exclude_id: Column) -> Column:
        """Return the weighted toxic vote and the nearest neighbours, excluding ``exclude_id``."""
        state = self.idf, tuple(self.index), self.example_ids, self.example_labels
        broadcast_state = spark.sparkContext.broadcast(state)
        k = self.settings.neighbours
        sharpness = self.settings.sharpness

        def compute_votes(
            count_vectors: pa.Array, exclude_ids: pa.Array
        ) -> list[tuple]:
            idf, index_arrays, ids, labels = broadcast_state.value
            index = BlockMaxIndex(*index_arrays)
            rows, terms, weights = _build_tfidf_vectors(count_vectors, idf)
            offsets = np.searchsorted(rows, np.arange(len(count_vectors) + 1))
            votes = [(0.0, [])] * len(count_vectors)
            for row in np.unique(rows):
                span = slice(offsets[row], offsets[row + 1])
                doc_id = exclude_ids[row].as_py()
                skip_row = -1 if doc_id is None else np.searchsorted(ids, doc_id)
                top_k, similarity = index.nearest(
                    terms[span], weights[span], k, skip_row
                )
                # The +1 in the denominator stops a few distant neighbours from deciding the vote.
                vote_weights = similarity**sharpness
                evidence = zip(
                    ids[top_k].tolist(), similarity.tolist(), labels[top_k].tolist()
                )
                votes[row] = vote_weights @ labels[top_k] / (
                    vote_weights.sum() + 1
                ), list(evidence)
            return votes

        return make_vectorized_udf(compute_votes, _VOTE_SCHEMA)(counts, exclude_id)


def term_counts(text: Column, vocabulary: Sequence[str]) -> Column:
    """Return the ``term`` ids found in a non-null text, ascending, each with its ``count``.

    If any term matches, a length term with id ``len(vocabulary)`` is appended with the word count.
    """
    num_features = len(vocabulary) + 1

    def count_terms(texts: pa.Array) -> pa.Array:
        words, forms = _tokenize_and_stem(texts)
        keys = []
        for form in forms:
            term_ids = (
                pc.index_in(form, pa.array(vocabulary, form.type))
                .fill_null(-1)
                .to_numpy()
            )
            in_vocab = np.flatnonzero(term_ids[words.code] >= 0)
            keys.append(
                words.owner[in_vocab] * num_features + term_ids[words.code[in_vocab]]
            )
        matched_rows = np.unique(np.concatenate(keys) // num_features)
        keys.append(matched_rows * num_features + len(vocabulary))
        pairs, counts = np.unique(np.concatenate(keys), return_counts=True)
        counts[pairs % num_features == len(vocabulary)] = np.bincount(words.owner)[
            matched_rows
        ]
        offsets = np.searchsorted(
            pairs, np.arange(len(texts) + 1) * num_features
        ).astype(np.int32)
        entries = pa.StructArray.from_arrays(
            [pairs % num_features, counts], ["term", "count"]
        )
        return pa.ListArray.from_arrays(offsets, entries)

    return make_vectorized_udf(count_terms, _TERM_COUNTS_SCHEMA)(text)


def _tokenize_and_stem(texts: pa.Array) -> tuple[Terms, list[pa.Array]]:
    """Return the tokens, and each distinct token's forms: itself and stems (null if too short)."""
    tokens = Terms.of(pc.utf8_split_whitespace(texts))
    # Split only the distinct tokens on punctuation, as there are far fewer of them.
    parts = Terms.of(
        pc.split_pattern_regex(pc.utf8_lower(tokens.distinct), r"[^\pL\pN\pM]+")
    )
    ends = np.searchsorted(parts.owner, np.arange(len(tokens.distinct)), side="right")
    sizes = np.diff(ends, prepend=0)[tokens.code]
    indices = np.repeat(ends[tokens.code] - sizes.cumsum(), sizes) + np.arange(
        sizes.sum()
    )
    words = Terms(np.repeat(tokens.owner, sizes), parts.code[indices], parts.distinct)
    forms = [words.distinct]
    for length in STEM_CHARS:
        stem = pc.utf8_rpad(
            pc.utf8_slice_codeunits(words.distinct, 0, length), length + 1, "*"
        )
        forms.append(
            pc.if_else(pc.greater(pc.utf8_length(words.distinct), length), stem, None)
        )
    return words, forms


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``toxic`` for up to ``limit`` ids, deduplicated by text."""
    valid = (
        labels.select("doc_id", col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .dropna()
    )
    doc_labels = valid.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    labelled = texts.join(broadcast_keys_if_small(sample, limit), "doc_id").groupBy(
        "text"
    )
    deduplicated = labelled.agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    return checkpoint_rows(deduplicated)


def _rank_toxic_terms(examples: DataFrame, settings: TrainingConfig) -> DataFrame:
    """Rank terms significantly more frequent in toxic examples; a lower ``rank`` is stronger."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
            )
            yield from (_count_examples_per_term(batch[chunk]) for chunk in chunks)

    n_total, n_toxic = examples.agg(F.count("*"), count_if(col("toxic") == 1)).first()
    grouped = examples.mapInArrow(
        count_partition, "term string, toxic long, clean long"
    ).groupBy("term")
    terms = grouped.agg(
        *(F.sum(name).cast("double").alias(name) for name in ("toxic", "clean"))
    )
    a, b = col("toxic"), col("clean")
    c, d = n_toxic - a, n_total - n_toxic - b

    def sum_xlogx(*counts: Column | int) -> Column:
        return sum(lit(n) * ln(greatest(lit(n), lit(1))) for n in counts)

    g_stat = 2 * (
        sum_xlogx(a, b, c, d, n_total) - sum_xlogx(a + b, c + d, a + c, b + d)
    )
    odds_ratio = (a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5))
    is_significant = (g_stat >= settings.min_association) & (
        odds_ratio >= settings.min_odds_ratio
    )
    clean_odds = ((b + 0.5) / (a + 0.5)).alias("doubt")
    rank = struct(clean_odds, (-g_stat).alias("weakness"), "term")
    ranked = checkpoint_rows(
        terms.filter(is_significant & lit(0 < n_toxic < n_total)).withColumn(
            "rank", rank
        )
    )

    # Drop stems that occur in exactly the same examples as a longer term; they add no information.
    length = F.length(rtrim("term", lit("*")))
    stems = (
        when(length > n, concat(left("term", lit(n)), lit("*"))) for n in STEM_CHARS
    )
    stem = explode(array_compact(array(*stems))).alias("term")
    redundant = ranked.select(stem, "toxic", "clean").distinct()
    return ranked.join(redundant, redundant.columns, "left_anti").select("term", "rank")


def _count_examples_per_term(examples: pa.RecordBatch) -> pa.RecordBatch:
    words, forms = _tokenize_and_stem(examples["text"])
    is_toxic = examples["toxic"].to_numpy() == 1
    batches = []
    for encoded in map(pc.dictionary_encode, forms):
        term_ids = encoded.indices.fill_null(-1).to_numpy()[words.code]
        n_terms = len(encoded.dictionary)
        pairs = pc.unique(
            pa.array((words.owner * n_terms + term_ids)[term_ids >= 0])
        ).to_numpy()
        rows, terms = np.divmod(pairs, max(n_terms, 1))
        toxic = np.bincount(terms[is_toxic[rows]], minlength=n_terms)
        clean = np.bincount(terms, minlength=n_terms) - toxic
        batches.append(
            pa.record_batch(
                {"term": encoded.dictionary, "toxic": toxic, "clean": clean}
            )
        )
    return pa.concat_batches(batches)


def _distinct_terms(texts: pa.Array) -> pa.Array:
    words, forms = _tokenize_and_stem(texts)
    encoded = pc.dictionary_encode(pa.concat_arrays(forms))
    n_terms = max(len(encoded.dictionary), 1)
    keys = []
    for form_ids in np.split(encoded.indices.fill_null(-1).to_numpy(), len(forms)):
        term_ids = form_ids[words.code]
        keys.append((words.owner * n_terms + term_ids)[term_ids >= 0])
    pairs = np.unique(np.concatenate(keys))
    offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) * n_terms).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, encoded.dictionary.take(pairs % n_terms))


def _select_top_terms(
    examples: DataFrame, toxic_terms: DataFrame, per_example: int
) -> list[str]:
    """Return the union of each toxic example's top ``per_example`` terms, strongest first."""
    terms = explode(
        make_vectorized_udf(_distinct_terms, "array<string>")("text")
    ).alias("term")
    toxic = examples.filter("toxic = 1").withColumn("example", row_key())
    ranks = toxic_terms.select(col("term").alias("key"), col("rank").alias("value"))
    ranked = with_lookup(
        toxic.select("example", terms), "rank", ranks, col("term"), "example"
    )
    row_number = F.row_number().over(Window.partitionBy("example").orderBy("rank"))
    numbered = ranked.filter(col("rank").isNotNull()).select(
        "rank", row_number.alias("place")
    )
    top_terms = numbered.filter(col("place") <= per_example).select("rank.*").distinct()
    return [row["term"] for row in sorted(top_terms.collect())]


def _compute_idf(corpus: DataFrame, n_terms: int) -> np.ndarray:
    """Compute smoothed IDF weights, treating the length term as present in every document."""
    terms = explode(array_union("counts.term", lit([n_terms]))).alias("term")
    doc_freq = np.zeros(n_terms + 1)
    for term, count in corpus.select(terms).groupBy("term").count().collect():
        doc_freq[term] = count
    return np.log((1 + doc_freq[-1]) / (1 + doc_freq)) + 1


def _build_tfidf_vectors(
    count_vectors: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized TF-IDF vectors as (row, term, weight) arrays, using square-root TF."""
    rows = np.repeat(
        np.arange(len(count_vectors)), pc.list_value_length(count_vectors).to_numpy()
    )
    terms, counts = (field.to_numpy() for field in count_vectors.flatten().flatten())
    weights = np.sqrt(counts) * idf[terms]
    return rows, terms, weights / np.sqrt(np.bincount(rows, weights**2))[rows]


def _fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit a non-decreasing sigmoid to smoothed labels (Platt, 1999) using Newton's method."""
    n_toxic = counts @ labels
    n_clean = counts @ (1 - labels)
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.stack([votes, np.ones(len(votes))], axis=1)
    coef = np.zeros(2)
    ridge = 1e-3
    for _ in range(200):
        probs = 1 / (1 + np.exp(-design @ coef))
        gradient = design.T @ (counts * (probs - targets)) + ridge * coef
        hessian = (design.T * counts * probs * (1 - probs)) @ design + ridge * np.eye(2)
        coef -= (step := np.linalg.solve(hessian, gradient))
        if np.abs(step).max() < 1e-8:
            return (
                _fit_platt_scaling(0 * votes, labels, counts)
                if coef[0] < 0
                else coef.tolist()
            )
    raise ArithmeticError("the calibration did not converge")
