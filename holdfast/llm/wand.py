"""Block-max WAND (Ding and Suel, 2011) for a batch of queries over one inverted index shard.

All posting lists share the same block boundaries, so the cursors of a query's terms advance from
block to block together. Each block is evaluated against the query's threshold, its current k-th
best score, in three steps:

1. Shallow check: skip the block unless the block maxima of the query's terms sum to the threshold.
2. Weak AND: select a document as a pivot only if its terms' upper bounds also reach the threshold.
3. Exact scoring: score the pivots, which raises the threshold for subsequent segments.

Each step is vectorized over a segment of blocks instead of looping over postings, and each posting
list uses its cheapest access path. Long lists are stored as dense byte rows: rows used by many
queries in a batch go through one matrix product, and each query sums its remaining rows without
multiplying. A short list is read in full, unless the query skips every block of the segment.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

from holdfast.llm.batches import concat_ranges

# Scores are rounded so that summation order cannot break a tie between identical documents.
SCORE_DECIMALS = 6
_SCORE_TOLERANCE = 10.0**-SCORE_DECIMALS

# Terms that occur in more than this fraction of a segment's documents are stored as dense rows.
_FREQUENT_SHARE = 0.06
# Memory budget for dense rows: four bytes per posting in the segment, plus this many per document.
ROW_BYTES_PER_DOCUMENT = 4096

# A row is included in the matrix product if a batch uses it more than this many times per query.
_POPULAR_SHARE = 0.15
_QUERIES_PER_PRODUCT = 128
# Summed rows are quantized finely enough that the mean entry spans at least this many steps.
_STEPS_PER_ENTRY = 10
_ROWS_PER_SUM = 48

# Bounds are accumulated in float32, where each term can add this much relative rounding error.
_ROUNDING_ERROR_PER_TERM = float(np.finfo("f4").eps)


class Postings(NamedTuple):
    """An inverted index of documents or queries, with postings stored contiguously by term."""

    ids: np.ndarray
    terms: np.ndarray
    """Sorted in ascending order."""
    counts: np.ndarray
    """Number of postings for each term."""
    places: np.ndarray
    """Index into ``ids`` for each posting."""
    weights: np.ndarray


def build_postings(
    ids: Sequence[int], terms: list[np.ndarray], weights: list[np.ndarray]
) -> Postings:
    """Build postings from each id's distinct terms and their weights."""
    positions = np.repeat(
        np.arange(len(ids), dtype=np.uint16), [len(vector) for vector in terms]
    )
    terms, weights = np.concatenate(terms), np.concatenate(weights)
    order = np.argsort(terms)
    unique_terms, counts = np.unique(terms[order], return_counts=True)
    return Postings(
        np.array(ids, np.int64), unique_terms, counts, positions[order], weights[order]
    )


class _SparseUpperBounds:
    """Upper bounds for selected posting lists across blocks, packed into four bytes per entry.

    Each entry is the smallest float32 above the weight whose low bits encode the document position.
    """

    def __init__(self, counts: np.ndarray, size: int, blocks: Iterable[Postings]):
        """``counts`` gives the posting list length per term index, or 0 to exclude the term."""
        self._counts = counts
        self._mask = (1 << int(size).bit_length()) - 1
        entries = np.empty(counts.sum(), "i4")
        offsets = np.cumsum(counts) - counts
        doc_base = 0
        for ids, terms, lengths, positions, weights in blocks:
            included = counts[terms] > 0
            mask = np.repeat(included, lengths)
            terms = terms[included]
            lengths = lengths[included]
            bits = weights[mask].astype("f4").view("i4") + 1
            bits += (positions[mask].astype("i4") + doc_base - bits) & self._mask
            entries[concat_ranges(offsets[terms], lengths)] = bits
            offsets[terms] += lengths
            doc_base += len(ids)
        packed = entries.tobytes()
        spans = map(slice, (4 * (offsets - counts)).data, (4 * offsets).data)
        self._lists = np.fromiter((packed[span] for span in spans), object, len(counts))

    def add_to(
        self, bounds: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> None:
        """Scatter-add the weighted posting lists of ``terms`` into ``bounds``."""
        entries = np.frombuffer(b"".join(self._lists.take(terms).tolist()), "i4")
        contributions = weights.repeat(self._counts.take(terms))
        contributions *= entries.view("f4")
        np.add.at(bounds, entries & self._mask, contributions)


class _DenseUpperBounds:
    """Upper bounds for frequent terms' posting lists, as dense rows of one byte per document.

    Each row is stored twice. The copy for matrix products is quantized to 1/255 of the term's
    maximum impact. The copy for sums is scaled by the term's unit weight and quantized to a
    ``step`` shared by all rows.
    """

    def __init__(self, rows: np.ndarray, units: np.ndarray, blocks: Sequence[Postings]):
        """``rows`` maps each term index to its dense row, or to -1 to exclude the term."""

        def get_entries(block: Postings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            row = rows.take(block.terms).repeat(block.counts)
            idx = np.flatnonzero(row >= 0)
            return row.take(idx), block.places.take(idx), block.weights.take(idx)

        maxima = np.zeros((len(blocks), len(units)))
        total = 0.0
        count = 0
        for block_maxima, (row, _, impacts) in zip(maxima, map(get_entries, blocks)):
            np.maximum.at(block_maxima, row, impacts)
            weighted = impacts * units.take(row)
            total = total + weighted.sum()
            count = count + np.count_nonzero(weighted)
        self.units = units
        self.maxima = maxima.astype("f4")
        self._peaks = maxima.max(axis=0)

        # Each unused bit in the entries allows one round of pairwise row addition without overflow.
        peak, mean = (
            ((self._peaks * units).max(), total / count) if count else (1.0, 1.0)
        )
        self._free_bits = max(int(np.log2(255 * mean / peak / _STEPS_PER_ENTRY)), 0)
        steps = 255 >> self._free_bits
        self.step = peak / steps

        offsets = np.cumsum([0, *(len(block.ids) for block in blocks)]).tolist()
        self._spans = list(map(slice, offsets, offsets[1:]))
        self._fine, self._coarse = np.zeros((2, len(units), offsets[-1]), "u1")
        for span, (row, col, impacts) in zip(self._spans, map(get_entries, blocks)):
            self._fine[:, span][row, col] = np.ceil(
                impacts / self._peaks.take(row) * 255
            )
            self._coarse[:, span][row, col] = np.ceil(
                impacts * units.take(row) / peak * steps
            )

    def products(
        self, rows: np.ndarray, weights: np.ndarray, read_mask: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each query's weighted sum of ``rows`` over the blocks that it reads."""
        weights = (weights * (self._peaks.take(rows) / 255)).astype("f4")
        buffer = np.empty(
            (min(len(weights), _QUERIES_PER_PRODUCT), self._fine.shape[1]), "f4"
        )
        for start in range(0, len(weights), _QUERIES_PER_PRODUCT):
            batch = slice(start, start + _QUERIES_PER_PRODUCT)
            bounds = buffer[: len(weights[batch])]
            for span, is_read in zip(self._spans, read_mask[batch].any(axis=0)):
                if is_read:
                    np.matmul(
                        weights[batch],
                        self._fine[rows, span].astype("f4"),
                        bounds[:, span],
                    )
                else:
                    bounds[:, span] = 0
            yield from bounds

    def add_to(
        self, bounds: np.ndarray, rows: np.ndarray, first: int, last: int
    ) -> None:
        """Add the quantized ``rows`` to ``bounds`` for blocks ``first`` to ``last``, inclusive."""
        span = slice(self._spans[first].start, self._spans[last].stop)
        for start in range(0, len(rows), _ROWS_PER_SUM):
            sums = self._coarse[rows[start : start + _ROWS_PER_SUM], span]
            for _ in range(min(self._free_bits, (len(sums) - 1).bit_length())):
                half = len(sums) // 2
                np.add(lower := sums[:half], sums[-half:], lower)
                sums = sums[:-half]
            total = np.add.reduce(sums, 0, "u2") if len(sums) > 1 else sums[0]
            np.add(span_bounds := bounds[span], total, span_bounds)


class Segment:
    """Blocks of similar documents, given as postings whose weights are score contributions.

    ``units`` maps common terms to their weight in a query that contains them once. It affects
    performance only.
    """

    def __init__(
        self, blocks: Iterable[Postings], units: Mapping[int, float] | None = None
    ):
        blocks, units = list(blocks), units or {}
        self.ids = np.concatenate([block.ids for block in blocks])
        self.sizes = np.array([len(block.ids) for block in blocks])
        self.terms, block_freqs = np.unique(
            np.concatenate([block.terms for block in blocks]), return_counts=True
        )
        blocks = [
            block._replace(terms=self.terms.searchsorted(block.terms))
            for block in blocks
        ]
        doc_freqs = np.zeros(len(self.terms), np.intp)
        self.peaks = np.zeros(len(self.terms))
        for block in blocks:
            doc_freqs[block.terms] += block.counts
            np.maximum.at(self.peaks, block.terms.repeat(block.counts), block.weights)

        max_rows = (ROW_BYTES_PER_DOCUMENT + 4 * doc_freqs.sum() // len(self.ids)) // 2
        candidates = np.flatnonzero(doc_freqs > _FREQUENT_SHARE * len(self.ids))
        frequent = candidates[np.argsort(-doc_freqs[candidates])[:max_rows]]
        self.rows = np.full(len(self.terms), -1, np.int32)
        self.rows[frequent] = np.arange(len(frequent))
        unit_weights = np.array(
            [units.get(term, 0.0) for term in self.terms[frequent].tolist()]
        )
        self.frequent = _DenseUpperBounds(self.rows, unit_weights, blocks)
        doc_freqs[frequent] = block_freqs[frequent] = 0
        self.rare = _SparseUpperBounds(doc_freqs, len(self.ids), blocks)
        self.rare_maxima = _SparseUpperBounds(
            block_freqs, len(blocks), map(_block_max_impacts, blocks)
        )

        # Deduplicate document vectors so that duplicates share exact impacts and are scored once.
        vectors, vector_ids = {}, []
        while blocks:
            vector_ids += (
                vectors.setdefault(vec, len(vectors))
                for vec in _iter_document_vectors(blocks.pop(0))
            )
        self._originals, self._asked = np.array(vector_ids), np.zeros(len(self.terms))
        self._exact = [
            (np.frombuffer(terms, "i4"), np.frombuffer(impacts))
            for terms, impacts in vectors
        ]

    def score(
        self, positions: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return one query's exact scores for the documents at ``positions``."""
        self._asked[terms] = weights
        vector_ids = self._originals.take(positions)
        scores = np.empty(len(self._exact))
        for vector_id in set(vector_ids.tolist()):
            doc_terms, impacts = self._exact[vector_id]
            scores[vector_id] = self._asked.take(doc_terms).dot(impacts)
        self._asked[terms] = 0
        return scores.take(vector_ids)


def _block_max_impacts(block: Postings) -> Postings:
    """Reduce a block to a single pseudo-document with the maximum impact of each term."""
    max_impacts = np.maximum.reduceat(
        block.weights, np.cumsum(block.counts) - block.counts
    )
    ones = np.ones(len(max_impacts), np.intp)
    return Postings(block.ids[:1], block.terms, ones, ones - 1, max_impacts)


def _iter_document_vectors(block: Postings) -> Iterator[tuple[bytes, bytes]]:
    """Iterate over the serialized terms and impacts of each document in a block."""
    order, spans = _group_postings_by_id(block)
    terms = np.repeat(block.terms.astype("i4"), block.counts).take(order)
    impacts = block.weights.take(order)
    return ((terms[span].tobytes(), impacts[span].tobytes()) for span in spans)


def _group_postings_by_id(postings: Postings) -> tuple[np.ndarray, list[slice]]:
    """Return the sort order that groups postings by id, and each id's slice in that order."""
    offsets = [
        0,
        *np.bincount(postings.places, minlength=len(postings.ids)).cumsum().tolist(),
    ]
    return np.argsort(postings.places, kind="stable"), list(
        map(slice, offsets, offsets[1:])
    )


class _Cursors:
    """The query terms that occur in a segment, grouped by query and by access path.

    All weights except the exact ones are expressed in the segment's quantization steps.
    """

    def __init__(
        self,
        segment: Segment,
        size: int,
        query: np.ndarray,
        term: np.ndarray,
        weight: np.ndarray,
    ):
        """The arrays hold one entry per matched term of ``size`` queries, sorted by query."""
        starts = query.searchsorted(np.arange(size + 1))
        self._term = term
        self._weight = weight
        self._starts = starts.tolist()
        row = segment.rows.take(term)
        scaled = (weight / segment.frequent.step).astype("f4")

        idx = np.flatnonzero(row < 0)
        self._rare = (term.take(idx), scaled.take(idx))
        self._rare_starts = idx.searchsorted(starts)

        idx = np.flatnonzero(row >= 0)
        units = segment.frequent.units
        row, weight = row.take(idx), weight.take(idx)
        self.frequent = np.zeros((size, len(units)), "f4")
        self.frequent[query.take(idx), row] = scaled.take(idx)
        is_popular = (
            np.bincount(row, weight, len(units)) > units * _POPULAR_SHARE * size
        )
        self.popular = np.flatnonzero(is_popular)

        # A row is added once per unit of weight. Rounding error must not cause an extra repeat.
        summed = np.flatnonzero(~is_popular.take(row) & (weight > 0))
        row = row.take(summed)
        repeats = np.ceil(weight.take(summed) / units.take(row) * (1 - 1e-12)).astype(
            np.intp
        )
        self._rows = row.repeat(repeats).astype(np.intp)
        self._row_starts = (
            idx.take(summed).repeat(repeats).searchsorted(starts).tolist()
        )

    def exact(self, query: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all of a query's matched terms and their exact weights."""
        span = slice(self._starts[query], self._starts[query + 1])
        return self._term[span], self._weight[span]

    def rare(self, query: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a query's terms with sparse posting lists and their scaled weights."""
        span = slice(self._rare_starts[query], self._rare_starts[query + 1])
        return self._rare[0][span], self._rare[1][span]

    def rows(self, query: int) -> np.ndarray:
        """Return the dense rows to sum for a query, excluding those in the matrix product."""
        return self._rows[self._row_starts[query] : self._row_starts[query + 1]]


class TopKSearcher:
    """Track the top ``k`` documents for each query of a batch in ``scores`` and ``doc_ids``.

    Results are ordered by score and then by id, and a score of 0 marks an empty slot. ``floors``
    gives each query a score that ``k`` documents elsewhere are known to reach.
    """

    def __init__(self, queries: Postings, k: int, floors: np.ndarray | float = 0.0):
        size = len(queries.ids)
        self._queries, self._k = queries, k
        self._starts = np.cumsum(queries.counts) - queries.counts
        self._kept = (
            1
            - (np.bincount(queries.places, minlength=size) + 4)
            * _ROUNDING_ERROR_PER_TERM
        )
        # Tied scores must pass the threshold, since a smaller id would win the tie-break.
        self._thresholds = (np.zeros(size) + floors - _SCORE_TOLERANCE).clip(min=0)
        self.scores = np.zeros((size, k))
        self.doc_ids = np.zeros((size, k), np.int64)

    def visit(self, segment: Segment) -> tuple[int, int]:
        """Search a segment for all queries and return the counts of block reads and pivots."""
        is_competitive, *matches = self._shared_terms(segment)
        if not is_competitive.any():
            return 0, 0
        cursors = _Cursors(segment, len(self.scores), *matches)
        frequent = segment.frequent
        scale = self._kept / frequent.step
        cutoffs = (self._thresholds * scale).astype("f4")

        frequent_bounds = cursors.frequent @ frequent.maxima.T
        block_bounds = frequent_bounds.copy()
        for query in np.flatnonzero(
            is_competitive & (block_bounds.min(axis=1) <= cutoffs)
        ).tolist():
            segment.rare_maxima.add_to(block_bounds[query], *cursors.rare(query))
        read_mask = block_bounds > cutoffs[:, None]
        first = read_mask.argmax(axis=1).tolist()
        last = (~read_mask[:, ::-1].argmax(axis=1)).tolist()

        # When frequent terms contribute little, their block maxima are tight enough as bounds.
        is_active = read_mask.any(axis=1)
        is_loose = frequent_bounds.max(axis=1) < cutoffs / 2
        loose = np.flatnonzero(is_active & is_loose)
        tight = np.flatnonzero(is_active & ~is_loose)
        popular_weights = cursors.frequent.take(cursors.popular, axis=1)[tight]
        initial_bounds = chain(
            (frequent_bounds[query].repeat(segment.sizes) for query in loose),
            frequent.products(cursors.popular, popular_weights, read_mask[tight]),
        )
        num_pivots = 0
        for query, bounds in zip([*loose.tolist(), *tight.tolist()], initial_bounds):
            if not is_loose[query]:
                frequent.add_to(bounds, cursors.rows(query), first[query], last[query])
            segment.rare.add_to(bounds, *cursors.rare(query))
            (pivots,) = (bounds > cutoffs[query]).nonzero()
            if len(pivots) > self._k:
                # Score the highest-bound pivots first to raise the threshold for the rest.
                pivots = pivots.take(bounds.take(pivots).argpartition(-self._k))
                top_pivots = pivots[-self._k :]
                pivots = pivots[: -self._k]
                num_pivots += self._offer(query, segment, cursors, top_pivots)
                pivots = pivots[
                    bounds.take(pivots) > self._thresholds[query] * scale[query]
                ]
            if len(pivots):
                num_pivots += self._offer(query, segment, cursors, pivots)
        return np.count_nonzero(read_mask), num_pivots

    def _shared_terms(self, segment: Segment) -> tuple[np.ndarray, ...]:
        """Find the queries that could reach their threshold with the segment's maximum impacts.

        Returns a mask of those queries, followed by the query index, term index and weight for
        each of their terms that occurs in the segment.
        """
        _, terms, counts, positions, weights = self._queries
        term_idx = segment.terms.searchsorted(terms).clip(max=len(segment.terms) - 1)
        matched = np.flatnonzero(segment.terms.take(term_idx) == terms)
        term_idx = term_idx.take(matched)
        counts = counts.take(matched)
        idx = concat_ranges(self._starts.take(matched), counts)
        query = positions.take(idx)
        term = term_idx.repeat(counts)
        weight = weights.take(idx)

        upper_bounds = np.bincount(
            query, weight * segment.peaks.take(term), len(self.scores)
        )
        is_competitive = upper_bounds > self._thresholds * self._kept
        idx = np.flatnonzero(is_competitive.take(query))
        idx = idx.take(query.take(idx).argsort(kind="stable"))
        return is_competitive, query.take(idx), term.take(idx), weight.take(idx)

    def _offer(
        self, query: int, segment: Segment, cursors: _Cursors, pivots: np.ndarray
    ) -> int:
        """Score ``pivots`` exactly, merge them into the top k and return the number scored."""
        scores = segment.score(pivots, *cursors.exact(query))
        (passing,) = (scores > self._thresholds[query]).nonzero()
        if len(passing):
            new_scores = np.maximum(
                scores[passing].round(SCORE_DECIMALS), _SCORE_TOLERANCE
            )
            score = np.concatenate([self.scores[query], new_scores])
            doc_id = np.concatenate([self.doc_ids[query], segment.ids[pivots[passing]]])
            top_k = np.lexsort((doc_id, -score))[: self._k]
            self.scores[query], self.doc_ids[query] = score[top_k], doc_id[top_k]
            self._thresholds[query] = max(
                self._thresholds[query], score[top_k[-1]] - _SCORE_TOLERANCE
            )
        return len(pivots)
