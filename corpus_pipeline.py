"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its
output is written to shared storage and read back by the next stage, so a lost executor costs at
most one task. All stages except the last preserve the columns of ``docs``. Null text is treated as
an empty string, text is never truncated, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm import exact_dedup, mixing, packing, settings, simhash, toxicity
from holdfast.llm.tokens import tokenizer_file
from holdfast.sources.storage import fingerprint, releasing_scratch, scratch_path
from holdfast.sources.tables import read_with_inferred_schema, table_path, write_once


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Rows with identical text are either all kept or all dropped.
    """
    labels = read_with_inferred_schema(spark, sf_dir, "labels").where(
        ~settings.held_out()
    )
    model = toxicity.train_toxicity(
        read_with_inferred_schema(spark, sf_dir, "documents"), labels
    )
    return toxicity.drop_toxic(docs, model)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then smallest id."""
    content = settings.dedup_content()
    preference = settings.dedup_preference()
    return exact_dedup.drop_exact_duplicates(docs, content, preference)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(
        docs, settings.SHINGLE_WORDS, settings.SIMHASH_RADIUS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target size."""
    weights = settings.MIX_WEIGHTS
    budget = settings.MIX_BUDGET
    return mixing.mix_sources(docs, weights, budget, settings.MIX_MAX_EPOCHS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all rows, including duplicates. Return the segments with token ids."""
    tokenizer_path = tokenizer_file(settings.TOKENIZER)
    return packing.pack_documents(
        docs, tokenizer_path, settings.SEQUENCE_TOKENS, settings.END_ID
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Stage outputs are saved in ``out_dir``, keyed by a fingerprint of the input files, so an
    interrupted run resumes after the last completed stage. Without ``out_dir``, they last only as
    long as the session.
    """
    input_hash = fingerprint(
        spark, *(table_path(sf_dir, name) for name in ("documents", "labels"))
    )
    run_dir = f"{out_dir or scratch_path(spark)}/corpus-{input_hash}"
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        with releasing_scratch(spark):
            docs = write_once(
                spark, run_dir, name, partial(stage_fn, spark, docs, sf_dir)
            )
    return docs
