"""From raw documents to packed token sequences, stage by stage.

Each stage takes the session, the documents that the stage before kept, and the folder of tables,
and returns documents with the same columns; the last returns token sequences. ``run`` writes
what each stage returns and goes on from the written table, so a lost executor never sets the
pipeline back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.llm.decontamination import without_contaminated
from payrail.llm.encoding import default_tokenizer
from payrail.llm.line_quality import clean_documents
from payrail.llm.near_duplicates import without_near_duplicates
from payrail.llm.packing import pack_documents
from payrail.llm.personal_data import mask_personal_data
from payrail.llm.storage import table, written

# Shorter benchmark items are phrases that clean documents use as well.
LEAST_ITEM_WORDS = 5


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop repetitive, tiny and depleted documents, and boilerplate lines of the rest."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_contaminated(docs, table(spark, root, "benchmark"), LEAST_ITEM_WORDS)


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences, with the documents that each holds pieces of."""
    sequences = pack_documents(docs, default_tokenizer("byte_bpe_50k.json"))
    return sequences.withColumn("doc_ids", F.array_distinct(F.col("pieces.doc_id")))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The token sequences of the ``documents`` table after all stages."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
