"""Exact BM25 top-k search over a sharded inverted index.

Documents are indexed in blocks within each partition, and blocks of similar documents are shuffled
into shards. Each shard evaluates all queries with block-max WAND, streaming them in batches from
shared storage. All shards score with the global document count, mean length and document
frequencies, so merging their top-k lists is exact. Blocks are searched in rounds of increasing
size, each starting from the score thresholds reached in earlier rounds.

A term is a lower-cased run of letters, digits and underscores, identified by its 64-bit hash.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, repeat
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.llm.batches import (
    batch_by_weight,
    resolve_filesystem,
    release_memory,
    chunk_text,
    iter_utf8_bytes,
)
from holdfast.llm.wand import (
    ROW_BYTES_PER_DOCUMENT,
    Postings,
    TopKSearcher,
    Segment,
    build_postings,
)
from holdfast.operators.lookup import lookup_join
from holdfast.operators.sizing import repartition_if_small
from holdfast.operators.staging import materialize, stage
from holdfast.sources.storage import qualify_path, require_input, scratch_path

# Each row holds the postings for a document block or a query batch. ``figures`` has one value per
# id: the document's length, or a lower bound on the score of the query's k-th hit.
_POSTINGS_SCHEMA = pa.schema(
    [
        ("cluster", pa.int64()),
        ("ids", pa.list_(pa.int64())),
        ("terms", pa.list_(pa.int64())),
        ("counts", pa.list_(pa.int32())),
        ("places", pa.binary()),
        ("weights", pa.binary()),
        ("figures", pa.list_(pa.float64())),
    ]
)
_HIT_TYPE = pa.struct([("loss", pa.float64()), ("doc_id", pa.int64())])
_HIT_LIST_SCHEMA = pa.schema([("query_id", pa.int64()), ("hits", pa.list_(_HIT_TYPE))])

_TERM = re.compile(r"\w+")
# This seed makes term ids match Spark's xxhash64.
_TERM_SEED = 42

# Per-task memory limits. They control how work is split and never affect results.
_POSTINGS_PER_ROW = 300_000
_CELLS_PER_SHARD = 50_000_000
_QUERIES_PER_BATCH = 512
_LISTS_PER_MERGE = 1024
_COMMON_TERMS = 50_000

# Shard memory per posting in 4-byte cells, including amortised term storage.
_CELLS_PER_POSTING = 10

# Each round multiplies the number of blocks searched by this factor.
_ROUND_GROWTH_FACTOR = 8
# Use more than two rounds only if the first round would still get at least this many blocks.
_BLOCKS_WORTH_A_WAVE = 32


class SearchIndex(NamedTuple):
    """Posting blocks and corpus-wide statistics."""

    blocks: DataFrame
    frequencies: DataFrame
    """For each ``term``, the number of ``documents`` that hold it."""
    block_count: int
    documents: int
    mean_length: float


def build_index(
    docs: DataFrame,
    cluster_by: Sequence[str] = (),
    block_documents: int = 512,
    folder: str | None = None,
) -> SearchIndex:
    """Index the full text of every row with a non-null ``doc_id``.

    The index is written to the new ``folder``, or by default to session-scoped scratch storage.
    Each block holds documents of similar length with the same ``cluster_by`` values, such as
    language. This tightens the block-max bounds without affecting results.

    Null or empty text counts as a document but matches nothing. Duplicate rows are indexed
    separately and can each be returned. Empty input yields an empty index, and other columns are
    ignored.
    """
    if not 0 < block_documents <= 1 << 16:
        raise ValueError("A block holds from 1 to 65,536 documents")

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (cluster, doc_id, terms, counts, float(counts.sum()))
            for batch in batches
            for cluster, doc_id, (terms, counts) in _iter_term_counts(batch)
        )
        return _build_posting_batches(rows, block_documents)

    texts = repartition_if_small(_texts(docs, cluster_by))
    # Long documents match the most terms, so searching them first raises the thresholds early.
    sorted_texts = texts.sortWithinPartitions("cluster", F.octet_length("text").desc())
    spark = docs.sparkSession
    folder = folder or scratch_path(spark)
    blocks = sorted_texts.mapInArrow(
        index_partition, from_arrow_schema(_POSTINGS_SCHEMA)
    )
    blocks.write.parquet(f"{folder}/blocks")
    terms = spark.read.parquet(f"{folder}/blocks").select(
        F.inline(F.arrays_zip("terms", "counts"))
    )
    frequencies = terms.groupBy("terms").sum("counts").toDF("term", "documents")
    frequencies.write.parquet(f"{folder}/frequencies")
    return open_index(spark, folder)


def open_index(spark: SparkSession, folder: str) -> SearchIndex:
    """Load an index written by ``build_index``."""
    blocks, frequencies = (
        spark.read.parquet(require_input(spark, f"{folder}/{name}"))
        for name in ("blocks", "frequencies")
    )
    block_count, doc_count, total_length = blocks.selectExpr(
        "count(*)", "sum(size(figures))", "sum(aggregate(figures, 0D, (a, b) -> a + b))"
    ).first()
    mean_length = total_length / doc_count if total_length else 1.0
    return SearchIndex(blocks, frequencies, block_count, doc_count or 0, mean_length)


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, 1-based ``rank``, ``doc_id``, ``score``.

    ``queries`` is also a documents table. Each term is weighted by its frequency in the query, with
    ``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``. Scores have six decimals, and ties go to the
    smaller id. Only documents sharing a term are returned, so a null or empty query yields no rows.
    Queries with a null id are dropped, and rows with the same id are merged into one query with all
    their terms.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    weighted_queries = stage(_compute_query_weights(index, queries, cluster_by))
    common_idfs = _common_idfs(index)
    search_round = partial(
        _search_blocks,
        k=k,
        k1=k1,
        b=b,
        mean_length=index.mean_length,
        units=common_idfs,
    )
    blocks = index.blocks.where("array_max(figures) > 0")

    first_round, *later_rounds = _split_into_rounds(blocks, index.block_count)
    hit_lists = search_round(
        first_round, weighted_queries.withColumn("floor", F.lit(0.0))
    )
    for shards in later_rounds:
        previous_hits = stage(_merge_top_k(hit_lists, k, index.block_count))
        thresholds = previous_hits.selectExpr(
            "query_id AS id", f"-get(hits, {k - 1}).loss AS floor"
        )
        bounded_queries = weighted_queries.join(thresholds, "id", "left").na.fill(
            {"floor": 0.0}
        )
        hit_lists = previous_hits.union(search_round(shards, bounded_queries))
    ranked = _merge_top_k(hit_lists, k, index.block_count).select(
        "query_id", F.posexplode("hits")
    )
    return ranked.selectExpr(
        "query_id", "pos + 1 AS rank", "col.doc_id", "-col.loss AS score"
    )


def _split_into_rounds(blocks: DataFrame, block_count: int) -> Iterator[DataFrame]:
    """Yield pseudo-random subsets of the blocks in increasing size, with one shard per partition.

    Each shard scans all queries, and does so again for every cluster it contains. To limit that
    cost, blocks are sorted by cluster and length, then split into shards that fill a task's memory.
    """
    strides = [_ROUND_GROWTH_FACTOR, 1]
    while block_count >= strides[0] * _ROUND_GROWTH_FACTOR * _BLOCKS_WORTH_A_WAVE:
        strides.insert(0, strides[0] * _ROUND_GROWTH_FACTOR)
    keyed_blocks = blocks.withColumn("key", F.xxhash64("ids"))
    cells = _estimate_cells(F.expr("octet_length(places) DIV 2"), F.size("ids"))
    sizes = keyed_blocks.groupBy("key").agg(
        F.min(F.struct("cluster", -F.array_max("figures"))).alias("likeness"),
        F.sum(cells).alias("cells"),
        sum((F.col("key") % stride != 0).cast("int") for stride in strides).alias(
            "wave"
        ),
    )
    # The window runs over one metadata row per block, without the postings.
    window = Window.partitionBy("wave").orderBy("likeness", "key")
    layout = materialize(
        sizes.withColumn("before", F.sum("cells").over(window) - F.col("cells"))
    )
    cells_by_round = dict(layout.groupBy("wave").sum("cells").collect())

    cores = blocks.sparkSession.sparkContext.defaultParallelism
    for round_index in range(len(strides)):
        total_cells = cells_by_round.get(round_index, 1)
        shard_count = ceil(total_cells / _CELLS_PER_SHARD / cores) * cores
        shard = F.expr(f"int(before DIV {ceil(total_cells / shard_count)}) AS shard")
        assignments = layout.where(F.col("wave") == round_index).select("key", shard)
        yield lookup_join(keyed_blocks, assignments, ["key"]).repartitionById(
            shard_count, "shard"
        )


def _estimate_cells(
    posting_count: int | Column, doc_count: int | Column
) -> int | Column:
    return posting_count * _CELLS_PER_POSTING + doc_count * (
        ROW_BYTES_PER_DOCUMENT // 4
    )


def _search_blocks(
    blocks: DataFrame,
    queries: DataFrame,
    k: int,
    k1: float,
    b: float,
    mean_length: float,
    units: dict[int, float],
) -> DataFrame:
    """Return a hit list per query and shard. A shard is as many blocks as fit in task memory."""
    query_folder = _store_queries(queries)

    def load_block(row: dict) -> tuple[int, Postings]:
        postings = _decode_postings(row, np.int32)
        lengths = row["figures"].values.to_numpy()
        length_norm = (k1 * (1 - b + b * lengths / mean_length))[postings.places]
        impacts = postings.weights * (k1 + 1) / (postings.weights + length_norm)
        return row["cluster"].as_py(), postings._replace(weights=impacts)

    def estimate_size(block: tuple[int, Postings]) -> int:
        return _estimate_cells(len(block[1].places), len(block[1].ids))

    def search_shard(shard: list[tuple[int, Postings]]) -> Iterator[pa.RecordBatch]:
        # Pop blocks as they are consumed to avoid holding two copies of the shard in memory.
        shard.sort(key=itemgetter(0))
        clusters = groupby((shard.pop() for _ in range(len(shard))), itemgetter(0))
        segments = [
            Segment((block for _, block in group), units) for _, group in clusters
        ]
        release_memory()
        for batch, thresholds in _read_queries(query_folder):
            searcher = TopKSearcher(batch, k, thresholds)
            for segment in segments:
                searcher.visit(segment)
            yield _build_hit_lists(batch.ids, searcher)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in batch_by_weight(
            map(load_block, _rows(batches)), estimate_size, _CELLS_PER_SHARD
        ):
            yield from search_shard(shard)

    return blocks.mapInArrow(search_partition, from_arrow_schema(_HIT_LIST_SCHEMA))


def _idf(index: SearchIndex) -> Column:
    return F.log1p(
        (index.documents - F.col("documents") + 0.5) / (F.col("documents") + 0.5)
    )


def _common_idfs(index: SearchIndex) -> dict[int, float]:
    """Collect IDFs for a bounded set of the most frequent terms, used to pre-weight postings."""
    common_terms = index.frequencies.orderBy(F.desc("documents"), "term").limit(
        _COMMON_TERMS
    )
    terms, idfs = common_terms.select("term", _idf(index)).toArrow().columns
    return dict(zip(terms.to_pylist(), idfs.to_pylist()))


def _compute_query_weights(
    index: SearchIndex, queries: DataFrame, cluster_by: Sequence[str]
) -> DataFrame:
    """Return each query's ``terms``, weighted by query term frequency times global IDF."""

    def explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_by_weight(
                _iter_term_counts(batch), lambda row: len(row[2][0]), _POSTINGS_PER_ROW
            ):
                clusters, ids, term_counts = zip(*chunk)
                sizes = [len(terms) for terms, _ in term_counts]
                columns = [np.repeat(clusters, sizes), np.repeat(ids, sizes)]
                columns += map(np.concatenate, zip(*term_counts))
                yield pa.record_batch(columns, ["cluster", "id", "term", "count"])

    texts = _texts(queries, cluster_by)
    terms = stage(
        texts.mapInArrow(explode_terms, "cluster long, id long, term long, count int")
    )
    idf = _idf(index)
    return (
        lookup_join(terms, index.frequencies, ["term"])
        .repartition("id")
        .groupBy("id", "term")
        .agg(
            F.min("cluster").alias("cluster"),
            F.max(F.col("count") * idf).alias("weight"),
        )
        .groupBy("id")
        .agg(
            F.min("cluster").alias("cluster"),
            F.collect_list(F.struct("term", "weight")),
        )
        .toDF("id", "cluster", "terms")
    )


def _store_queries(queries: DataFrame) -> str:
    """Write weighted queries as inverted batches, for every shard to read."""

    def invert_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (
                *keys,
                *(field.to_numpy() for field in terms.values.flatten()),
                threshold.as_py(),
            )
            for batch in batches
            for *keys, terms, threshold in zip(
                *_keys(batch), batch["terms"], batch["floor"]
            )
        )
        return _build_posting_batches(rows, _QUERIES_PER_BATCH)

    # Queries of similar length tend to benefit from matrix multiplication on the same terms.
    sort_keys = ["cluster", F.size("terms")]
    sorted_queries = queries.repartitionByRange(*sort_keys, "id").sortWithinPartitions(
        *sort_keys
    )
    folder = scratch_path(queries.sparkSession)
    sorted_queries.mapInArrow(
        invert_partition, from_arrow_schema(_POSTINGS_SCHEMA)
    ).write.parquet(folder)
    return qualify_path(queries.sparkSession, folder)


def _merge_top_k(hit_lists: DataFrame, k: int, max_lists: int) -> DataFrame:
    """Merge each query's hit lists by tree aggregation, so no group collects from every shard."""
    top_hits = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias(
        "hits"
    )
    while (max_lists := ceil(max_lists / _LISTS_PER_MERGE)) > 1:
        salt = F.pmod(F.xxhash64("hits"), F.lit(max_lists))
        hit_lists = hit_lists.groupBy("query_id", salt).agg(top_hits)
    return hit_lists.groupBy("query_id").agg(top_hits)


def _texts(docs: DataFrame, cluster_by: Sequence[str]) -> DataFrame:
    return docs.where("doc_id IS NOT NULL").select(
        F.xxhash64(F.lit(0), *cluster_by).alias("cluster"),
        F.col("doc_id").cast("long").alias("id"),
        F.col("text").alias("text"),
    )


def _keys(batch: pa.RecordBatch) -> tuple[list[int], list[int]]:
    return batch["cluster"].to_pylist(), batch["id"].to_pylist()


def _iter_term_counts(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*_keys(batch), map(_count_terms, iter_utf8_bytes(batch["text"])))


def _count_terms(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    counts = Counter()
    for chunk in chunk_text(text):
        counts.update(_TERM.findall(chunk.decode(errors="replace").lower()))
    hashes = map(xxhash.xxh64_intdigest, map(str.encode, counts), repeat(_TERM_SEED))
    return np.fromiter(hashes, np.uint64).view(np.int64), np.fromiter(
        counts.values(), np.int32
    )


def _build_posting_batches(
    rows: Iterable[tuple], max_ids: int
) -> Iterator[pa.RecordBatch]:
    """Build per-cluster ``_POSTINGS_SCHEMA`` rows from ``(cluster, id, terms, weights, figure)``."""
    min_weight = ceil(_POSTINGS_PER_ROW / max_ids)
    for cluster, group in groupby(rows, itemgetter(0)):
        for chunk in batch_by_weight(
            group, lambda row: max(len(row[2]), min_weight), _POSTINGS_PER_ROW
        ):
            _, ids, terms, weights, figures = zip(*chunk)
            ids, terms, counts, id_indices, weights = build_postings(
                ids, terms, weights
            )
            values = [
                ids,
                terms,
                counts.astype(np.int32),
                id_indices.tobytes(),
                weights.tobytes(),
            ]
            yield pa.record_batch(
                [[value] for value in (cluster, *values, figures)],
                schema=_POSTINGS_SCHEMA,
            )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield {name: batch[name][row_index] for name in batch.schema.names}


def _decode_postings(row: dict, weight_type: type) -> Postings:
    """Decode a row into ``Postings``, copying the arrays so the Arrow batch can be freed."""
    return Postings(
        *(
            row[name].values.to_numpy().astype(np.int64)
            for name in ("ids", "terms", "counts")
        ),
        np.frombuffer(row["places"].as_py(), np.uint16),
        np.frombuffer(row["weights"].as_py(), weight_type),
    )


def _read_queries(folder: str) -> Iterator[tuple[Postings, np.ndarray]]:
    filesystem, path = resolve_filesystem(folder)
    for file in filesystem.get_file_info(fs.FileSelector(path)):
        if file.extension == "parquet":
            with pq.ParquetFile(
                file.path, filesystem=filesystem, buffer_size=1 << 20
            ) as reader:
                for row in _rows(reader.iter_batches(batch_size=1, use_threads=False)):
                    yield _decode_postings(row, np.float64), row[
                        "figures"
                    ].values.to_numpy()


def _build_hit_lists(query_ids: np.ndarray, searcher: TopKSearcher) -> pa.RecordBatch:
    """Build per-query hit lists, negating scores so an ascending sort puts the best hits first."""
    hit_mask = searcher.scores > 0
    hits = pa.StructArray.from_arrays(
        [-searcher.scores[hit_mask], searcher.doc_ids[hit_mask]], type=_HIT_TYPE
    )
    offsets = np.cumsum([0, *hit_mask.sum(axis=1)], dtype=np.int32)
    hit_lists = pa.record_batch(
        [query_ids, pa.ListArray.from_arrays(offsets, hits)], schema=_HIT_LIST_SCHEMA
    )
    return hit_lists.filter(pa.array(hit_mask[:, 0]))
