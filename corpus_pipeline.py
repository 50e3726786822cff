"""From raw documents to token ids: the stages of the training-data pipeline, in order.

Each stage is a function of the session, the documents that the stage before
it kept, and the folder of the corpus tables.  All but the last return
documents with the columns of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm import line_dedup, mixing, sentencepiece_sampling, simhash, toxicity
from riskframe.llm.common import read_table, stored


def reject_toxic(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop the documents that the classifier chain finds toxic."""
    return toxicity.without_toxic(docs, toxicity.corpus_chain(spark, table_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep every line only where it occurs first."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Bring the sources to their target sizes; a document may come out twice or not at all."""
    return mixing.mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Encode the texts as sampled pieces: ``doc_id``, ``ids``, ``n_pieces`` and ``restored``."""
    return sentencepiece_sampling.encode_documents(docs, sentencepiece_sampling.load_pieces())


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table; each result is written before the next stage reads it."""
    docs = read_table(spark, table_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, table_dir), name.replace(" ", "-"))
    return docs
