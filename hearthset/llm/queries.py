"""Jobs that run the operators on a directory of tables: ``documents``, ``labels``, ``benchmark`` and ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthset.llm import (
    decontamination,
    jaccard,
    lm_scoring,
    pii,
    secret_scan,
    sharding,
    simhash,
    toxicity,
)
from hearthset.llm.encoding import encode_with_round_trip_check
from hearthset.llm.lexical_search import search
from hearthset.llm.pieces import PieceModel
from hearthset.llm.pii_patterns import PII_KINDS
from hearthset.llm.spans import digest
from hearthset.llm.tables import is_held_out, read_table
from hearthset.llm.token_counts import count_tokens
from hearthset.llm.top_k import quantise, top_k
from hearthset.llm.whitening import fit_whitening, identity_error, whiten
from hearthset.llm.words import Subwords
from hearthset.workspace import materialize

# Bytes each document occupies in a shard in addition to its text.
_RECORD_OVERHEAD = 16

# Zero point for quantised embeddings stored as unsigned values.
_ZERO_LEVEL = 1_000_000


def encoded(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each row of ``docs``, returning ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip``."""
    encoded_docs = docs.select(
        "doc_id", encode_with_round_trip_check(model).alias("found")
    )
    return encoded_docs.selectExpr(
        "doc_id", "bigint(size(found.ids)) AS n_tokens", "found.*"
    )


def encode_documents(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode back to the original text."""
    return encoded(
        read_table(spark, data_dir, "documents"), PieceModel.load(spark, model_path)
    )


def count_document_tokens(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Count the SentencePiece tokens in each document."""
    counts = count_tokens(PieceModel.load(spark, model_path)).alias("counts")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", counts)
        .select("doc_id", "counts.*")
    )


def scan_for_secrets(
    spark: SparkSession, data_dir: str, *, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Locate credentials and random-looking strings in each document."""
    docs = read_table(spark, data_dir, "documents")
    spans = secret_scan.find_secrets(
        secret_scan.fit_thresholds(docs, false_discovery_rate)
    )
    return docs.select("doc_id", spans.alias("found")).select(
        "doc_id", *digest(F.col("found"), secret_scan.PATTERNS)
    )


def score_fluency(
    spark: SparkSession, data_dir: str, *, vocabulary_path: str | None = None
) -> DataFrame:
    """Compute each document's log probability under a language model trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = lm_scoring.train_language_model(
        docs.filter(~is_held_out(5)), Subwords.load(spark, vocabulary_path)
    )
    scores = lm_scoring.score_texts(docs, model)
    return scores.select(
        "doc_id", is_held_out(5).alias("held_out"), *scores.columns[1:]
    )


def scan_for_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate PII in each document: email and IP addresses, card and phone numbers, and names."""
    docs = read_table(spark, data_dir, "documents")
    spans = pii.find_pii(pii.train_weakly_supervised_tagger(docs))
    return docs.select("doc_id", spans.alias("found")).select(
        "doc_id", *digest(F.col("found"), PII_KINDS)
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find exact nearest neighbours by quantised inner product for vectors whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", 64).alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, *, n_shards: int = 40
) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its assignment with ``n_shards + 1`` shards."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("long") + _RECORD_OVERHEAD).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    manifest = sharding.assign_shard_slots(entries, "doc_id", n_shards)
    return manifest.withColumn(
        "grown_shard", sharding.compute_shard(manifest, "doc_id", n_shards + 1)
    )


def train_toxicity_classifier(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityClassifier:
    """Train a toxicity classifier on two thirds of the documents and their labels."""
    docs, labels = (
        read_table(spark, data_dir, name).filter(~is_held_out(3))
        for name in ("documents", "labels")
    )
    return toxicity.train_from_labels(docs, labels)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity from 0 to 1 and flag those that meet the rejection threshold."""
    score = toxicity.toxicity_score(train_toxicity_classifier(spark, data_dir)).alias(
        "score"
    )
    scores = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out(3).alias("held_out"), score
    )
    return scores.withColumn("predicted", toxicity.is_toxic(F.col("score")).cast("int"))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def whiten_embeddings(
    spark: SparkSession, data_dir: str, *, n_components: int = 16
) -> DataFrame:
    """Whiten each quantised embedding, returning one row per component. Vectors are deduplicated for fitting.

    ``deviation`` is exactly n squared times the squared distance from the mean, or null if that overflows a long.
    Values too large to quantise are treated as non-finite.
    """
    quantised = F.transform(
        quantise("embedding", 64), lambda x: F.try_add(x, F.lit(_ZERO_LEVEL))
    )
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantised.alias("vector")
    )
    distinct_vectors = materialize(vectors.select("vector").distinct()).filter(
        F.forall("vector", F.isnotnull)
    )
    whitening = fit_whitening(distinct_vectors, n_components)
    dimension_sums = (
        distinct_vectors.select(F.posexplode("vector"))
        .groupBy("pos")
        .agg(F.try_sum("col"))
        .collect()
    )
    n = F.lit(whitening.n_vectors).cast("long")
    scaled_diffs = F.zip_with(
        "vector",
        F.lit([total for _, total in sorted(dimension_sums)]).cast("array<long>"),
        lambda x, total: F.try_subtract(
            F.try_multiply(n, F.coalesce(x, F.lit(0))), total
        ),
    )
    deviation = F.aggregate(
        scaled_diffs,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    whitened = vectors.select(
        "vec_id", deviation.alias("deviation"), whiten(whitening).alias("coordinates")
    )
    return whitened.select(
        "*", F.posexplode("coordinates").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(whitening.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(identity_error(distinct_vectors, whitening)).alias("identity_error"),
    )


def search_benchmark_items(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` documents for each benchmark item, ranked by BM25."""
    return search(
        read_table(spark, data_dir, "benchmark"),
        read_table(spark, data_dir, "documents"),
        k,
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct shingle count and the smallest id in its Jaccard similarity group."""
    return jaccard.find_similar_groups(read_table(spark, data_dir, "documents"))
