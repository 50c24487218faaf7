"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (``doc_id, text, lang, source``), ``labels`` (``doc_id, toxic``) and ``embeddings``
(``vec_id, embedding``). A held-out split of the documents is excluded from model training and flagged in the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    crc32,
    lit,
    sort_array,
    zeroifnull,
)

from holdfast.llm import mixing
from holdfast.llm.jaccard import JaccardIndex
from holdfast.llm.language import LanguageModel
from holdfast.llm.licences import LicenceScanner
from holdfast.llm.neighbours import GraphIndex
from holdfast.llm.packing import pack_by_retrieval
from holdfast.llm.suffix_tree import SuffixTreeModel
from holdfast.llm.token_counts import count_tokens
from holdfast.llm.tokenizing import resolve_tokenizer_path
from holdfast.llm.toxicity import ToxicityModel

PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_LENGTH = 2048
COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
TOXICITY_THRESHOLD = 0.5
QUERY_ID_INTERVAL = 100
# Source weights at the start, middle and end of training, with means 1, 2 and 3. Low weights decay; high ones ramp up.
MIXING_SCHEDULES = [[1.5, 1.0, 0.5], [2.0, 2.0, 2.0], [2.5, 3.0, 3.5]]


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """Flag rows in the held-out ``fold``, assigned by the CRC-32 of the ``doc_id`` string modulo ``folds``."""
    return (crc32(col("doc_id").cast("string")) % folds == fold).alias("held_out")


def fit_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    return LanguageModel.fit(read(spark, data_dir).filter(~held_out()))


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return ToxicityModel.fit(
        read(spark, data_dir), read(spark, data_dir, "labels").filter(~held_out())
    )


def build_piece_manifest(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with their token ids replaced by a checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "entry_id",
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack related documents into training sequences and return the position of each document piece."""
    path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return build_piece_manifest(
        pack_by_retrieval(read(spark, data_dir), path, EOS_TOKEN_ID, SEQUENCE_LENGTH)
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language, confidence score and language spans."""
    prediction = fit_language_model(spark, data_dir).identify("text").alias("found")
    scored = read(spark, data_dir).select("doc_id", held_out(), prediction)
    return scored.select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and supporting passages."""
    prediction = fit_toxicity_model(spark, data_dir).judge("text").alias("found")
    scored = read(spark, data_dir).select("doc_id", held_out(), prediction)
    predicted_label = (
        (col("found.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id", "held_out", "found.score", predicted_label, "found.passages"
    )


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    token_counts = count_tokens(
        read(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return token_counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates, linking documents with a Jaccard similarity of at least 0.75 on 5-word shingles."""
    return JaccardIndex.build(read(spark, data_dir)).components()


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families declared in each document and the paragraphs that declare them."""
    docs = read(spark, data_dir)
    return LicenceScanner.fit(docs).scan(docs)


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of ``QUERY_ID_INTERVAL``."""
    vectors = read(spark, data_dir, "embeddings")
    return GraphIndex.build(vectors).search(
        vectors.filter(col("vec_id") % QUERY_ID_INTERVAL == 0), k=10
    )


def score_with_suffix_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model and under a unigram baseline."""
    docs = read(spark, data_dir)
    is_held_out = held_out(folds=7, fold=2)
    model = SuffixTreeModel.fit(docs.filter(~is_held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples from each document, and their training positions."""
    sizes = mixing.compute_document_sizes(read(spark, data_dir))
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_schedules_round_robin(sizes, MIXING_SCHEDULES)
    )
    positions = sort_array(collect_list("position")).alias("positions")
    sampled = (
        mixing.build_curriculum(sizes, targets)
        .groupBy("doc_id")
        .agg(F.sum("size").alias("taken"), positions)
    )
    return (
        mixing.join_source_targets(sizes, targets, "source_size", "target")
        .join(sampled, "doc_id", "left")
        .withColumns(
            {"taken": zeroifnull("taken"), "positions": coalesce("positions", array())}
        )
        .select(
            "doc_id", "size", "source_size", "target", "taken", "source", "positions"
        )
    )
