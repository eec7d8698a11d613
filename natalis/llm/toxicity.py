"""Toxicity scoring with a k-nearest-neighbour (kNN) classifier over labelled texts.

Only a few percent of a text's words make it toxic, so neighbours computed over all words would
mostly reflect language and topic. As is usual for kNN text classification (Yang and Pedersen,
1997), feature selection limits the vocabulary to words and prefixes associated with the label. All
other words map to a single out-of-vocabulary (OOV) term, which preserves relative frequencies.

Texts are represented as TF-IDF vectors over that vocabulary. The nearest examples by exact cosine
similarity cast inverse-distance-weighted votes, and a logistic curve fitted to leave-one-out votes
calibrates the result into a probability.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    xxhash64,
)

from natalis.llm.bag_minhash import Bags
from natalis.llm.batches import (
    Words,
    to_list_array,
    count_pairs,
    flatten_list_array,
    lengths_to_offsets,
    slice_by_bytes,
    small_batches,
)
from natalis.llm.block_max import BlockMaxIndex
from natalis.llm.frames import checkpoint_and_cleanup, text_or_empty, with_struct_fields
from natalis.operators.grouping import aggregate, repartition_across_cores

STEM_LENGTHS = range(3, 9)
STEM_MARK = "*"
MIN_RATE_RATIO = 4
OTHER_WORDS = 0
# This many OOV words count as one occurrence, so the OOV term doesn't dominate the vector.
OTHER_WORDS_PER_OCCURRENCE = 50

_COUNT_BATCH_BYTES = 4 << 20
_SHINGLE_WORDS, _SKETCH_SIZE = 5, 3
_VOTE_DECIMALS = 3
_RESULT_SCHEMA = (
    "score double, vote double, terms array<string>, "
    "evidence array<struct<doc_id:long,cosine:double,examples:long,toxic:long>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training and voting settings for the kNN classifier.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their ids. Their
    discriminative terms form the vocabulary and the index that is broadcast to the executors.

    The ``neighbours`` nearest examples vote with weight ``1 / (1 - cosine + softening)``. Identical
    vectors are indexed once and share the neighbour slots they fill. The top ``evidence`` vectors
    are included in the output.
    """

    max_examples: int = 50_000
    neighbours: int = 15
    softening: float = 0.02
    evidence: int = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted kNN toxicity classifier.

    ``vocabulary`` lists terms 1, 2, ..., most discriminative first. For each indexed vector,
    ``examples`` holds the minimum ``doc_id``, the example count and the toxic example count.
    """

    vocabulary: list[str]
    idf: np.ndarray
    index: BlockMaxIndex
    examples: np.ndarray
    voting: ToxicitySettings
    curve: tuple[float, float] = (0.0, -math.inf)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on ``labels`` with ``doc_id`` and ``toxic`` (0 or 1), using all ``docs`` for IDF.

    Labels with nulls or no matching document are ignored. Conflicting labels resolve to toxic.
    Identical texts are deduplicated. With no examples, the model scores everything 0.
    """
    labelled = aggregate(
        labels.dropna(subset=["doc_id", "toxic"]), ["doc_id"], "max(toxic) AS toxic"
    )
    sampled = checkpoint_and_cleanup(
        labelled.orderBy(xxhash64("doc_id"), "doc_id").limit(settings.max_examples)
    )
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    examples = texts.join(broadcast(sampled), "doc_id")
    examples = checkpoint_and_cleanup(
        aggregate(
            examples, ["text"], "min(doc_id) AS doc_id", "int(max(toxic)) AS toxic"
        )
    )
    vocabulary = _select_discriminative_terms(_drop_near_duplicate_examples(examples))
    idf = _inverse_document_frequencies(texts, vocabulary)
    vectors = _distinct_vectors(examples, vocabulary, idf)

    table = vectors.toArrow()
    (terms, sizes), (weights, _) = flatten_list_array(
        table["terms"]
    ), flatten_list_array(table["weights"])
    index = BlockMaxIndex.build(
        np.repeat(np.arange(len(sizes)), sizes), terms, weights, len(idf)
    )
    counts = np.stack(
        [table[name].to_numpy() for name in ("doc_id", "examples", "toxic")], axis=1
    )
    model = ToxicityModel(vocabulary, idf, index, counts, settings)
    return replace(model, curve=_calibrate(vectors, model)) if len(table) else model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each document for toxicity, based on its ``text`` alone.

    Adds ``score`` (the probability of being toxic), ``vote`` (the toxic fraction of the weighted
    vote), ``terms`` (the text's discriminative terms) and ``evidence`` (its nearest neighbours).

    Null or empty text is scored like any text without discriminative terms. Requires no shuffle.
    """
    load_model = _broadcast(docs, model)

    @arrow_udf(_RESULT_SCHEMA)
    def predict_batch(texts: pa.Array) -> pa.Array:
        local_model = load_model()
        predictions = []
        cache = {}
        for rows in slice_by_bytes(texts):
            for terms, weights in _iter_sparse_vectors(
                *_vectorise(texts[rows], local_model.vocabulary, local_model.idf)
            ):
                cache_key = (terms.tobytes(), weights.tobytes())
                if cache_key not in cache:
                    cache[cache_key] = _predict(local_model, terms, weights)
                predictions.append(cache[cache_key])
        return pa.array(predictions, _prediction_type())

    return with_struct_fields(docs, predict_batch("text"))


def _prediction_type() -> pa.DataType:
    int64, float64 = pa.int64(), pa.float64()
    evidence = pa.struct(
        {"doc_id": int64, "cosine": float64, "examples": int64, "toxic": int64}
    )
    terms = pa.list_(pa.string())
    return pa.struct(
        {
            "score": float64,
            "vote": float64,
            "terms": terms,
            "evidence": pa.list_(evidence),
        }
    )


def _broadcast(df: DataFrame, model: ToxicityModel) -> Callable[[], ToxicityModel]:
    """Broadcast the model and return a function that loads it.

    The model is sent as plain values so executors can load it without this package.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.idf, model.index.plain(), model.examples)
    )
    settings, curve = model.voting, model.curve

    def load_model() -> ToxicityModel:
        vocabulary, idf, index, examples = broadcast_model.value
        return ToxicityModel(
            vocabulary, idf, BlockMaxIndex.of(*index), examples, settings, curve
        )

    return load_model


def _drop_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop examples that share a MinHash value with a lower-id example of the same label.

    Otherwise, many near duplicates of one toxic text would make its rare words look discriminative.
    """

    @arrow_udf("array<double>")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        bag_batches = (
            Bags.of_shingles(texts[rows], _SHINGLE_WORDS)
            for rows in slice_by_bytes(texts)
        )
        signatures = np.concatenate(
            [bags.signatures(_SKETCH_SIZE) for bags in bag_batches]
        )
        return to_list_array(signatures.ravel(), np.full(len(texts), _SKETCH_SIZE))

    hashes = examples.select(
        "doc_id", "toxic", explode(compute_minhash("text")).alias("value")
    )
    first_per_hash = aggregate(hashes, ["value", "toxic"], "min(doc_id) AS doc_id")
    deduplicated_ids = (
        first_per_hash.groupBy("doc_id").count().filter(col("count") >= _SKETCH_SIZE)
    )
    return examples.join(
        broadcast(checkpoint_and_cleanup(deduplicated_ids)), "doc_id", "left_semi"
    )


def _candidate_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their prefixes of each stem length (null where a word is too short)."""
    yield words
    lengths = pc.utf8_length(words)
    marker = pa.scalar(STEM_MARK, words.type)
    separator = pa.scalar("", words.type)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), marker, separator
        )
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _select_discriminative_terms(examples: DataFrame) -> list[str]:
    """Select terms overrepresented in toxic examples, ranked by the likelihood-ratio statistic G.

    Across n terms, G reaches about 2 ln n by chance alone, so that is the selection threshold.
    Terms in fewer than three toxic examples aren't tested. With many examples, even a common word's
    weak association is significant, so a term must also be ``MIN_RATE_RATIO`` times as frequent in
    toxic examples as in clean ones.
    """

    def count_terms_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, size=_COUNT_BATCH_BYTES):
            words = Words.split(batch["text"]).as_terms()
            toxic = batch["toxic"].to_numpy()
            rows, codes, _ = count_pairs(words.rows, words.codes)
            for form in _candidate_terms(words.vocabulary):
                encoded = form.dictionary_encode()
                terms = encoded.indices.fill_null(-1).to_numpy()[codes]
                term_rows, terms, _ = count_pairs(rows[terms >= 0], terms[terms >= 0])
                doc_freqs = np.bincount(
                    2 * terms + toxic[term_rows], minlength=2 * len(encoded.dictionary)
                )
                yield pa.record_batch(
                    {
                        "term": encoded.dictionary,
                        "clean": doc_freqs[::2],
                        "toxic": doc_freqs[1::2],
                    }
                )

    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    if not n_toxic or not n_clean:
        return []
    counts = examples.mapInArrow(
        count_terms_by_label, "term string, clean long, toxic long"
    )
    counts = aggregate(counts, ["term"], "sum(clean) AS clean", "sum(toxic) AS toxic")
    candidates = checkpoint_and_cleanup(counts.filter("toxic >= 3"))

    total = n_toxic + n_clean
    term_total = "(toxic + clean)"
    contingency_cells = [
        ("toxic", f"{term_total} * {n_toxic}"),
        ("clean", f"{term_total} * {n_clean}"),
        (f"({n_toxic} - toxic)", f"({total} - {term_total}) * {n_toxic}"),
        (f"({n_clean} - clean)", f"({total} - {term_total}) * {n_clean}"),
    ]
    g_expr = " + ".join(
        f"IF({n} = 0, 0, 2 * {n} * ln({n} * {total} / ({margin_product})))"
        for n, margin_product in contingency_cells
    )
    selected = (
        candidates.filter(f"toxic * {n_clean} >= clean * {MIN_RATE_RATIO * n_toxic}")
        .withColumn("g", expr(g_expr))
        .filter(col("g") >= 2 * math.log(max(candidates.count(), 1)))
        .orderBy(desc("g"), desc(F.length("term")), "term")
    )
    return [row.term for row in selected.select("term").collect()]


def _term_counts(texts: pa.Array, vocabulary: list[str]) -> tuple[np.ndarray, ...]:
    """Return sorted (text, term) pairs with counts. Each word maps only to its top-ranked term."""
    words = Words.split(texts).as_terms()
    known_terms = pa.array(vocabulary, words.vocabulary.type)
    oov_rank = len(vocabulary)
    ranks = [
        pc.index_in(form, known_terms).fill_null(oov_rank)
        for form in _candidate_terms(words.vocabulary)
    ]
    best_ranks = pc.min_element_wise(*ranks).to_numpy()
    terms = np.where(best_ranks == oov_rank, OTHER_WORDS, best_ranks + 1)[words.codes]
    empty_rows = np.flatnonzero(words.per_text() == 0)
    padding = np.full(len(empty_rows), OTHER_WORDS)
    return count_pairs(
        np.concatenate([words.rows, empty_rows]), np.concatenate([terms, padding])
    )


def _inverse_document_frequencies(
    texts: DataFrame, vocabulary: list[str]
) -> np.ndarray:
    def count_docs_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in small_batches(batches):
            totals += np.bincount(
                _term_counts(batch["text"], vocabulary)[1], minlength=len(totals)
            )
        yield pa.record_batch({"term": np.arange(len(totals)), "n": totals})

    doc_freqs = np.zeros(len(vocabulary) + 1)
    counts = texts.select("text").mapInArrow(count_docs_per_term, "term long, n long")
    for term, n in aggregate(counts, ["term"], "sum(n)").collect():
        doc_freqs[term] = n
    return np.log1p((texts.count() + 1) / (doc_freqs + 1))


def _vectorise(
    texts: pa.Array, vocabulary: list[str], idf: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return L2-normalised sqrt(TF) * IDF vectors as flat terms, flat weights and vector sizes."""
    rows, terms, counts = _term_counts(texts, vocabulary)
    frequencies = np.where(
        terms == OTHER_WORDS, counts / OTHER_WORDS_PER_OCCURRENCE, counts
    )
    weights = np.sqrt(frequencies) * idf[terms]
    return (
        terms,
        weights / np.sqrt(np.bincount(rows, weights**2))[rows],
        np.bincount(rows),
    )


def _iter_sparse_vectors(
    terms: np.ndarray, weights: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple]:
    offsets = lengths_to_offsets(sizes).tolist()
    return (
        (terms[start:end], weights[start:end])
        for start, end in zip(offsets, offsets[1:])
    )


def _distinct_vectors(
    examples: DataFrame, vocabulary: list[str], idf: np.ndarray
) -> DataFrame:
    """Return the distinct example vectors, sorted by descending OOV weight.

    This order tightens the block-max bounds for the OOV term, which occurs in nearly every text.
    """

    def vectorise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            terms, weights, sizes = _vectorise(batch["text"], vocabulary, idf)
            with_terms = batch.drop_columns("text").append_column(
                "terms", to_list_array(terms, sizes)
            )
            yield with_terms.append_column("weights", to_list_array(weights, sizes))

    schema = "doc_id long, toxic int, terms array<long>, weights array<double>"
    vectors = aggregate(
        examples.mapInArrow(vectorise_batches, schema),
        ["terms", "weights"],
        "min(doc_id) AS doc_id",
        "count(*) AS examples",
        "sum(toxic) AS toxic",
    )
    oov_weight = expr(f"IF(terms[0] = {OTHER_WORDS}, weights[0], 0)")
    return checkpoint_and_cleanup(vectors).orderBy(
        oov_weight.desc(), "terms", "weights"
    )


def _knn_vote(
    model: ToxicityModel,
    cosines: np.ndarray,
    example_counts: np.ndarray,
    toxic_counts: np.ndarray,
) -> float:
    """Return the toxic fraction of the weighted vote, or the base rate if no neighbour votes."""
    slots = np.diff(
        np.minimum(lengths_to_offsets(example_counts), model.voting.neighbours)
    )
    weights = (
        slots / np.maximum(example_counts, 1) / (1 - cosines + model.voting.softening)
    )
    if not weights @ example_counts:
        return model.examples[:, 2].sum() / max(model.examples[:, 1].sum(), 1)
    return (weights @ toxic_counts) / (weights @ example_counts)


def _predict(model: ToxicityModel, terms: np.ndarray, weights: np.ndarray) -> tuple:
    neighbours, cosines = model.index.nearest(terms, weights, model.voting.neighbours)
    doc_ids, example_counts, toxic_counts = model.examples[neighbours].T
    vote = _knn_vote(model, cosines, example_counts, toxic_counts)
    slope, intercept = model.curve
    matched_terms = [
        model.vocabulary[term - 1] for term in terms if term != OTHER_WORDS
    ]
    evidence = list(
        zip(doc_ids[: model.voting.evidence], cosines, example_counts, toxic_counts)
    )
    return _logistic(slope * vote + intercept), vote, matched_terms, evidence


def _logistic(value):
    return 0.5 + 0.5 * np.tanh(value / 2)


def _calibrate(vectors: DataFrame, model: ToxicityModel) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept on leave-one-out votes."""
    load_model = _broadcast(vectors, model)

    def compute_leave_one_out_votes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = load_model()
        for batch in batches:
            (terms, sizes), (weights, _) = flatten_list_array(
                batch["terms"]
            ), flatten_list_array(batch["weights"])
            votes = []
            for vector in _iter_sparse_vectors(terms, weights, sizes):
                neighbours, cosines = local_model.index.nearest(
                    *vector, local_model.voting.neighbours + 1
                )
                _, example_counts, toxic_counts = local_model.examples[neighbours].T
                is_self = np.arange(len(neighbours)) == 0
                for label, n in enumerate(
                    [example_counts[0] - toxic_counts[0], toxic_counts[0]]
                ):
                    if n:
                        vote = _knn_vote(
                            local_model,
                            cosines,
                            example_counts - is_self,
                            toxic_counts - label * is_self,
                        )
                        votes.append({"vote": vote, "toxic": label, "n": n})
            yield pa.RecordBatch.from_pylist(votes)

    votes = repartition_across_cores(vectors).mapInArrow(
        compute_leave_one_out_votes, "vote double, toxic long, n long"
    )
    binned = aggregate(votes, [f"round(vote, {_VOTE_DECIMALS})", "toxic"], "sum(n)")
    return _fit_logistic(*np.array(sorted(binned.collect()), float).T)


def _fit_logistic(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic curve with Newton's method and return its slope and intercept.

    Targets are smoothed away from 0 and 1 so the slope stays finite on perfectly separable votes.
    """
    n_toxic = counts @ labels
    n_clean = counts @ (1 - labels)
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.stack([votes, np.ones_like(votes)])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = _logistic(coefs @ features)
        hessian = features * counts * probs * (1 - probs) @ features.T + 1e-3 * np.eye(
            2
        )
        coefs += np.linalg.solve(hessian, features @ (counts * (targets - probs)))
    if coefs[0] < 0:
        # Uninformative votes correlate negatively with the held-out label, so use the base rate.
        return 0.0, math.log((n_toxic + 1) / (n_clean + 1))
    return float(coefs[0]), float(coefs[1])
