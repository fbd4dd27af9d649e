"""From raw documents to token ids: drop what should not be trained on, mask personal data, and encode the rest.

Every stage takes a SparkSession, the previous stage's output and the input table directory.
All stages but the last preserve their input columns. Columns may have any names and contain
nulls, texts may have any length, and empty input produces empty output.

    spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthset.llm import decontamination, pii, queries, simhash, toxicity
from hearthset.llm.pieces import PieceModel
from hearthset.llm.tables import read_table
from hearthset.session import build_session
from hearthset.workspace import create_scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the documents and labels in ``sf_dir``.

    Each row is scored on its full text. Null and empty texts are kept; rows scoring exactly the threshold are dropped.
    """
    classifier = queries.train_toxicity_classifier(spark, sf_dir)
    return docs.filter(~toxicity.is_toxic(toxicity.toxicity_score(classifier)))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each group of near duplicates.

    Null and empty texts form one group, and identical rows are deduplicated.
    """
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table anywhere in their text.

    Null and empty texts are kept. Rows with a null or duplicate id are evaluated independently.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with placeholder tags, updating ``n_chars`` where the text changes.

    All rows are kept, and null and empty texts are unchanged.
    """
    masked_text = pii.mask_pii(
        pii.train_weakly_supervised_tagger(docs), secret_kinds=("assign", "access")
    )
    updates = {"text": masked_text}
    if "n_chars" in docs.columns:
        masked_length = F.length(masked_text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(
            masked_text != F.col("text"), masked_length
        ).otherwise(F.col("n_chars"))
    return docs.withColumns(updates)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids, with a round-trip check.

    All rows are kept; null and empty texts produce no tokens.
    """
    return queries.encoded(docs, PieceModel.load(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("sentencepiece", encode),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet to the new directory ``<output_dir>/<stage>`` and read back.
    Without ``output_dir``, outputs go to a scratch directory that exists for the lifetime of the application.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input_dir", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="the folder that gets a Parquet table per stage"
    )
    given = parser.parse_args()
    run_pipeline(build_session(), given.input_dir, given.output_dir)
