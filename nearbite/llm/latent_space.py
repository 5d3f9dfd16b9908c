"""Latent semantic analysis of passages: TF-IDF over hashed words, reduced by a distributed randomised SVD.

Words are hashed to a fixed number of terms, so every matrix that is collected or broadcast has a fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearbite.arrow import to_list_array, changes, lengths_to_offsets
from nearbite.llm import text_arrays as arrays
from nearbite.llm.corpus import sanitize_text
from nearbite.llm.text_arrays import Ragged

# Term 0 is reserved for padding the last passage of a text and has zero weight.
N_TERMS = 1 << 14
# A passage is two strides long, so consecutive passages overlap by half.
STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

_OVERSAMPLING = 8
_PASSAGES_PER_TASK = 5000
_PASSAGE_BATCH_SIZE = 512
_TERMS_PER_ROW = 512
_SUM_BATCH_SIZE = 4


@dataclass(frozen=True)
class Passages:
    """Overlapping passages of a text batch. Passage ``i`` spans ``strides`` ``firsts[i]`` and ``firsts[i] + 1``."""

    strides: np.ndarray
    firsts: np.ndarray
    rows: np.ndarray
    first_words: np.ndarray

    @classmethod
    def of(cls, words: Ragged, stride: int = STRIDE) -> Passages:
        """Split each text into passages that cover all its words. A text with no words produces no passages."""
        n_strides = np.maximum(2, -(-words.lengths // stride)) * (words.lengths > 0)
        offsets = lengths_to_offsets(n_strides)
        n_passages = np.maximum(0, n_strides - 1)
        terms = np.zeros(offsets[-1] * stride, np.uint16)
        terms[arrays.concat_ranges(offsets[:-1] * stride, words.lengths)] = (
            1 + words.values % (N_TERMS - 1)
        )
        rows = np.repeat(np.arange(len(words)), n_passages)
        positions = arrays.concat_ranges(0, n_passages)
        return cls(
            terms.reshape(-1, stride),
            offsets[rows] + positions,
            rows,
            positions * stride,
        )

    def __len__(self) -> int:
        return len(self.firsts)

    @property
    def terms(self) -> np.ndarray:
        return np.hstack([self.strides[self.firsts], self.strides[self.firsts + 1]])

    def lengths(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector."""
        terms = np.sort(self.terms, axis=1)
        is_run_start = changes(terms.ravel())
        is_run_start[:: terms.shape[1]] = True
        starts = np.flatnonzero(is_run_start)
        squares = np.zeros(terms.size, np.float32)
        squares[starts] = np.square(
            idf[terms.ravel()[starts]]
            * np.diff(starts, append=terms.size).astype(np.float32)
        )
        return np.sqrt(squares.reshape(terms.shape).sum(axis=1))

    def embedded(self, idf: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
        """Project each passage's L2-normalised TF-IDF vector into the latent space, summing each stride only once."""
        sums = _row_sums(term_vectors, self.strides)
        vectors = (sums[:-1] + sums[1:]).take(self.firsts, axis=0)
        vectors /= self.lengths(idf)[:, None]
        return vectors

    def add_gram_product(
        self, idf: np.ndarray, term_vectors: np.ndarray, product: np.ndarray
    ) -> None:
        """Add each :meth:`embedded` passage, divided by its TF-IDF norm, to its terms' rows of ``product`` in place."""
        sums = _row_sums(term_vectors, self.strides)
        scales = np.zeros((len(self.strides), 1), np.float32)
        scales[self.firsts, 0] = self.lengths(idf) ** -2
        projections = (sums[:-1] + sums[1:]) * scales[:-1]
        sums[:-1], sums[-1:] = projections, 0
        sums[1:] += projections
        order = np.argsort(self.strides.ravel(), kind="stable")[
            np.count_nonzero(self.strides == 0) :
        ]
        terms = self.strides.ravel()[order]
        rows = order // self.strides.shape[1]
        # Tree reduction: each round sums a term's rows in small groups, which is much faster than one row at a time.
        while len(terms):
            starts = np.flatnonzero(changes(terms))
            counts = np.diff(starts, append=len(terms))
            n_groups, remainders = np.divmod(counts, _SUM_BATCH_SIZE)
            for offset in range(_SUM_BATCH_SIZE - 1):
                indices = starts[remainders > offset] + offset
                for chunk in np.split(
                    indices,
                    range(_PASSAGE_BATCH_SIZE, len(indices), _PASSAGE_BATCH_SIZE),
                ):
                    product[terms[chunk]] += sums.take(rows[chunk], axis=0)
            sums = _row_sums(
                sums,
                rows[
                    arrays.concat_ranges(starts + remainders, counts - remainders)
                ].reshape(-1, _SUM_BATCH_SIZE),
            )
            terms = np.repeat(terms[starts], n_groups)
            rows = np.arange(len(sums))


def _row_sums(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the ``vectors`` selected by each row of ``indices``."""
    sums = np.zeros((len(indices), vectors.shape[1]), np.float32)
    for start in range(0, len(sums), _PASSAGE_BATCH_SIZE):
        chunk = slice(start, start + _PASSAGE_BATCH_SIZE)
        for column in indices[chunk].T:
            sums[chunk] += vectors.take(column, axis=0)
    return sums


def compute_idf(documents: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's smoothed IDF over the passages of all documents, and the total passage count."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_TERMS, np.int64)
        for passages in _iter_passages(batches, STRIDE):
            terms = np.sort(passages.terms, axis=1)
            terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
            counts[1:] += np.bincount(terms.ravel(), minlength=N_TERMS)[1:]
            counts[0] += len(passages)
        yield pa.record_batch({"term": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = documents.select(sanitize_text().alias("text")).mapInArrow(
        count_terms, "term bigint, n bigint"
    )
    totals = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(totals["term"].to_numpy(), totals["n"].to_numpy(), N_TERMS)
    idf = np.log1p((counts[0] + 1) / (counts + 1)).astype(np.float32)
    idf[0] = 0
    return idf, int(counts[0])


def passage_tfidf_vectors(
    documents: DataFrame, idf: np.ndarray, stride: int
) -> DataFrame:
    """Return each passage's L2-normalised TF-IDF vector as ``terms`` and ``values``. Duplicate terms are additive."""

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passages in _iter_passages(batches, stride):
            terms, counts = passages.terms, np.count_nonzero(passages.terms, axis=1)
            values = idf[terms] / passages.lengths(idf)[:, None]
            columns = {
                "terms": terms[terms > 0].astype(np.int32),
                "values": values[terms > 0],
            }
            yield pa.record_batch(
                {
                    name: to_list_array(column, counts)
                    for name, column in columns.items()
                }
            )

    return documents.select(sanitize_text().alias("text")).mapInArrow(
        vectorize, "terms array<int>, values array<float>"
    )


def right_singular_vectors(
    rows: DataFrame,
    rank: int,
    n_passes: int = 2,
    seed: int = 0,
    further_rows: Callable[[np.ndarray], np.ndarray] | None = None,
) -> np.ndarray:
    """Return the top right singular vectors of a materialised :func:`passage_tfidf_vectors` matrix, as columns.

    Uses randomised subspace iteration (Halko, Martinsson and Tropp 2011). Executors multiply a thin random matrix by
    the rows and their transpose. The driver collects only the thin product and orthonormalises it for the next pass.

    ``further_rows`` computes the same product for a part of the matrix that is too large to materialise. It is called
    once, in the last pass, with the basis estimated from the materialised rows.
    """
    n_partitions = max(1, math.ceil(rows.count() / _PASSAGES_PER_TASK))
    basis = np.random.default_rng(seed).choice(
        np.array([-1, 1], np.int8), (N_TERMS, rank + _OVERSAMPLING)
    )
    for remaining_passes in reversed(range(n_passes)):
        product = _gram_product(rows.repartition(n_partitions), basis)
        if further_rows and not remaining_passes:
            product = product + further_rows(basis)
        basis = np.linalg.svd(product, full_matrices=False).U
    return basis[:, :rank]


def corpus_product(
    documents: DataFrame, idf: np.ndarray, weight: float, basis: np.ndarray
) -> np.ndarray:
    """Compute ``weight * A.T @ A @ basis`` directly from the texts, where ``A`` is the passage TF-IDF matrix."""

    def multiply(batches: Iterable[pa.RecordBatch], basis: np.ndarray) -> np.ndarray:
        term_vectors = np.ascontiguousarray(basis * idf[:, None])
        product = np.zeros(basis.shape, np.float32)
        for passages in filter(len, _iter_passages(batches, STRIDE)):
            passages.add_gram_product(idf, term_vectors, product)
        product *= weight * idf[:, None]
        return product

    # Each partition emits a full-size product, so scale the partition count with the cores rather than the corpus size.
    texts = documents.select(sanitize_text().alias("text"))
    return _summed(
        texts.coalesce(2 * documents.sparkSession.sparkContext.defaultParallelism),
        basis,
        multiply,
    )


def _gram_product(rows: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where ``A`` is the sparse matrix stored in ``rows``."""

    def multiply(batches: Iterable[pa.RecordBatch], basis: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(basis.T, np.float32)
        product = np.zeros_like(columns)
        for batch in filter(len, batches):
            terms = batch["terms"].flatten().to_numpy().astype(np.intp)
            values = batch["values"].flatten().to_numpy()
            counts = pc.list_value_length(batch["terms"]).to_numpy()
            starts = lengths_to_offsets(counts)[:-1]
            for column, sums in zip(columns, product):
                projections = np.add.reduceat(column[terms] * values, starts)
                sums += np.bincount(
                    terms, np.repeat(projections, counts) * values, N_TERMS
                )
        return product.T

    return _summed(rows, basis, multiply)


def _summed(
    df: DataFrame, basis: np.ndarray, product_fn: Callable[..., np.ndarray]
) -> np.ndarray:
    """Call ``product_fn`` with each partition's batches and the broadcast ``basis``, and sum the results."""
    broadcast_basis = df.sparkSession.sparkContext.broadcast(basis)
    schema = "first_term bigint, sums binary"

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = product_fn(batches, broadcast_basis.value)
        for start in range(0, N_TERMS, _TERMS_PER_ROW):
            yield pa.record_batch(
                {
                    "first_term": [start],
                    "sums": [product[start : start + _TERMS_PER_ROW].tobytes()],
                }
            )

    def sum_partials(partials: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(partial, np.float32)
            for partial in sorted(partials["sums"].to_pylist())
        )
        return pa.table(
            {"first_term": partials["first_term"][:1], "sums": [total.tobytes()]}
        )

    totals = (
        df.mapInArrow(multiply, schema)
        .groupBy("first_term")
        .applyInArrow(sum_partials, schema)
        .toArrow()
    )
    broadcast_basis.destroy()
    packed = b"".join(totals.sort_by("first_term")["sums"].to_pylist())
    return (
        np.frombuffer(packed, np.float32).reshape(basis.shape)
        if packed
        else np.zeros(basis.shape, np.float32)
    )


def _iter_passages(
    batches: Iterable[pa.RecordBatch], stride: int
) -> Iterator[Passages]:
    for batch in batches:
        for chunk in arrays.text_slices(batch["text"]):
            yield Passages.of(arrays.word_hashes(batch["text"][chunk]), stride)
