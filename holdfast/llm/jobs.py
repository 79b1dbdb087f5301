"""Jobs that run each corpus operator on a full table in a data folder, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import mixing, settings, warc
from holdfast.llm.documents import text_or_empty
from holdfast.llm.exact_dedup import find_exact_duplicates
from holdfast.llm.html_text import extract_main_text
from holdfast.llm.packing import pack_documents
from holdfast.llm.search import build_index, search
from holdfast.llm.secret_scan import BASE_RULES, find_secrets
from holdfast.llm.sharding import assign_shards
from holdfast.llm.simhash import find_near_duplicates
from holdfast.llm.tokens import tokenizer_file
from holdfast.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from holdfast.operators.sizing import repartition_if_small
from holdfast.operators.staging import stage
from holdfast.sources.storage import scratch_path
from holdfast.sources.tables import read_with_inferred_schema


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``pages`` to WARC files, then read them back and summarise each record.

    A page whose HTML duplicates that of a page with a smaller id is stored as a revisit record.
    Without ``out_dir``, the archives are temporary and scoped to the Spark session.
    """
    archive_dir = out_dir or scratch_path(spark)
    pages = read_with_inferred_schema(spark, data_dir, "pages")
    warc.write_archives(warc.capture_pages(pages, settings.CAPTURE_DATE), archive_dir)
    return warc.summarize_records(warc.read_archives(spark, archive_dir)).select(
        warc.parse_page_id(F.col("record_id")).alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        warc.parse_page_id(F.col("refers_to")).alias("refers_to"),
        "intact",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the training mix, with its source's target."""
    doc_sizes = mixing.measure_documents(
        repartition_if_small(_read_documents(spark, data_dir))
    )
    plan = mixing.plan_mix(
        doc_sizes, settings.MIX_WEIGHTS, [settings.MIX_BUDGET], settings.MIX_MAX_EPOCHS
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixing.count_copies(doc_sizes, plan).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def similar_documents(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 20
) -> DataFrame:
    """Return the top ``k`` BM25 matches across the corpus for each query document.

    Queries are the full texts of the documents whose id is divisible by ``query_every``. A query's
    own document is ranked like any other.
    """
    docs = _read_documents(spark, data_dir)
    queries = docs.where(F.col("doc_id") % query_every == 0)
    return search(
        build_index(docs, cluster_by=["lang"]), queries, k, cluster_by=["lang"]
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and mark the longest as the one to keep."""
    content = settings.dedup_content()
    dedup_results = find_exact_duplicates(
        repartition_if_small(_read_documents(spark, data_dir)),
        content,
        settings.dedup_preference(),
        carry={"text_sha256": F.sha2(content, 256)},
    )
    return dedup_results.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def curve_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign documents to shards with equal row counts, clustered by source, language and size.

    Changing the shard count requires a full reshard, so ``grown_shard`` is always null.
    """
    text = text_or_empty().cast("binary")
    size = F.length(text).cast("long") + settings.RECORD_OVERHEAD_BYTES
    metadata = _read_documents(spark, data_dir).select(
        "doc_id",
        "source",
        "lang",
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(stage(metadata), ["source", "lang", "size"], shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing menus, adverts, comments and markup."""
    pages = extract_main_text(
        repartition_if_small(read_with_inferred_schema(spark, data_dir, "pages"))
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    dedup_results = find_near_duplicates(
        _read_documents(spark, data_dir),
        settings.SHINGLE_WORDS,
        settings.SIMHASH_RADIUS,
    )
    fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return dedup_results.select("doc_id", fingerprint, "component_id", "kept")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, with counts and a digest of base rule matches.

    For an assignment, the span covers only the secret value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(repartition_if_small(_read_documents(spark, data_dir))).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into training sequences, and list each piece with its checksum."""
    tokenizer_path = tokenizer_file(settings.TOKENIZER, tokenizer_dir)
    pieces = pack_documents(
        _read_documents(spark, data_dir),
        tokenizer_path,
        settings.SEQUENCE_TOKENS,
        settings.END_ID,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_examples: int = 20_000
) -> DataFrame:
    """Train the toxicity classifier and score every document.

    Training uses at most ``max_examples`` labels and excludes the 20% ``held_out`` split.
    """
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    labels = read_with_inferred_schema(spark, data_dir, "labels").where(
        ~settings.held_out()
    )
    return score_toxicity(docs, train_toxicity(docs, labels, max_examples)).select(
        "doc_id",
        settings.held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_inferred_schema(spark, data_dir, "documents")
