"""Production settings shared by the corpus jobs and the corpus pipeline."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.llm.documents import WHITE_SPACE, text_or_empty

# Pages have no capture timestamp, so a fixed one keeps their archives reproducible.
CAPTURE_DATE = "1970-01-01T00:00:00Z"

MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_MAX_EPOCHS = 2

RECORD_OVERHEAD_BYTES = 16

SHINGLE_WORDS = 3
SIMHASH_RADIUS = 3

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 2


def dedup_content() -> Column:
    """Return the exact deduplication key: the text with whitespace removed."""
    return F.regexp_replace(text_or_empty(), WHITE_SPACE, "")


def dedup_preference() -> list[Column]:
    """Return sort keys that prefer the longest duplicate, which retains the most formatting."""
    return [-F.length(text_or_empty())]


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, which no classifier may train on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
