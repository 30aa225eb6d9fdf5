"""From raw documents to training sequences, stage by stage.

Toxic documents go, one document of each group of near duplicates stays,
credentials are masked, the sources are mixed to their weights, and what results
is packed into sequences of tokens.  Each stage is written before the next one
reads it, so a failure costs one stage at most.  Rows may have missing, empty or
repeated ids and texts; each stage says what becomes of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.jaccard_join import keep_one_per_group
from wardflow.llm.mixing import mix_sources
from wardflow.llm.packing import default_tokenizer, pack_documents
from wardflow.llm.secrets import mask_secrets
from wardflow.llm.tables import read_corpus_table, stored
from wardflow.llm.toxicity import fit_on_corpus, reject_toxic

#: What Spark hands to Python at a time, at most.  All stages share the same executors, and its
#: defaults of 10,000 whole texts or 64 MB are held several times over on both sides.
BATCH_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": 1_000,
                "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20}
#: What a packing task may take to remember words, in workers that other stages use too.
WORD_MEMORY = 48 << 20


def _limit_batches(spark: SparkSession) -> None:
    """Lower the session's batch size; it applies when the stage's result is written, so it stays."""
    for setting, limit in BATCH_LIMITS.items():
        current = int(spark.conf.get(setting).rstrip("b"))
        if not 0 < current <= limit:
            spark.conf.set(setting, limit)


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones doesn't call toxic; rows without text stay."""
    _limit_batches(spark)
    return reject_toxic(docs, fit_on_corpus(spark, docs, data_dir))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar texts; rows without text or id stay."""
    _limit_batches(spark)
    return keep_one_per_group(docs)


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials masked and ``n_chars`` as the text then is, 0 without text."""
    _limit_batches(spark)
    masked = mask_secrets(docs)
    length = F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", length)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; those without a source are one source."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, by sequence and offset; a text without words has its end id."""
    _limit_batches(spark)
    return pack_documents(docs, default_tokenizer(), word_memory=WORD_MEMORY, keep_words=False)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("secrets", mask_credentials),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
