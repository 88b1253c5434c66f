"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last only filter rows and preserve every input column, including extra ones. Text is
never truncated, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.llm.decontamination import find_leaks, remove_leaks
from ledgerdock.llm.jobs import train_toxicity_model, pack_documents, read_table
from ledgerdock.llm.language_id import fit_language_model, filter_by_language
from ledgerdock.llm.simhash import remove_near_duplicates
from ledgerdock.llm.toxicity import remove_toxic
from ledgerdock.runtime.storage import TemporaryFolder
from ledgerdock.runtime.workspace import get_shared_folder, write_and_reload


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no corpus language, such as those with null text or no letters.

    Filtering depends only on the text, so a null ``lang`` is allowed and duplicate rows get the
    same result.
    """
    return filter_by_language(docs, fit_language_model(docs))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, using a model trained on ``labels``.

    Filtering depends only on the text, and null text is treated as empty. If there are no toxic
    training examples, all rows are kept.
    """
    return remove_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels")), "toxic"
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of exact or near duplicates.

    Null and empty texts form a single cluster.
    """
    return remove_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts never match."""
    return remove_leaks(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into training sequences. Null or empty text yields only the end token."""
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed output.

    Each stage's output is written to shared storage and read back, then deleted once the next
    stage's output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = TemporaryFolder(spark, get_shared_folder(spark), "stage")
        docs = write_and_reload(stage(spark, docs, sf_dir), f"{folder.path}/{name}")
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
