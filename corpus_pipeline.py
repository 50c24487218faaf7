"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the input table directory, which the two filter
stages use to fit their models. Every stage except the last returns rows of ``docs`` with the columns unchanged.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    regexp_extract,
    zeroifnull,
)

from holdfast.llm import jobs, mixing
from holdfast.llm.frames import materialize
from holdfast.llm.jaccard import drop_near_duplicates
from holdfast.llm.packing import pack_by_retrieval
from holdfast.llm.tokenizing import resolve_tokenizer_path

# Low enough to accept a text that is split evenly across three known languages.
MIN_LANGUAGE_SCORE = 0.3
# In nats per letter, relative to the training texts. Low enough for short texts with names, keys or a foreign line.
MIN_LANGUAGE_LIKELIHOOD = -1.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely clean than toxic. Null and empty texts count as clean."""
    return docs.filter(
        jobs.fit_toxicity_model(spark, sf_dir).judge("text")["score"]
        < jobs.TOXICITY_THRESHOLD
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written in a language the model was trained on.

    Texts without letters are always dropped. If the model has no languages, all other texts are kept.
    """
    model = jobs.fit_language_model(spark, sf_dir)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    # The score only ranks the known languages against each other; the likelihood shows whether any of them matches.
    is_known_language = model.likelihood("text") >= MIN_LANGUAGE_LIKELIHOOD
    return docs.filter(
        is_known_language & (model.identify("text")["score"] >= MIN_LANGUAGE_SCORE)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group. Rows with a null id are dropped."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size and sort the documents into training order."""
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_schedules_round_robin(sizes, jobs.MIXING_SCHEDULES)
    )
    return mixing.sort_by_training_position(
        docs, mixing.build_curriculum(sizes, targets)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including repeats, into sequences with related rows that are nearby in the training order."""
    tokenizer_path = resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    return jobs.build_piece_manifest(
        pack_by_retrieval(
            docs,
            tokenizer_path,
            jobs.EOS_TOKEN_ID,
            jobs.SEQUENCE_LENGTH,
            _get_sort_columns(docs),
        )
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = jobs.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _get_sort_columns(docs: DataFrame) -> list[Column]:
    """Return sort keys for the Parquet write order, or for the current row order if ``docs`` is not Parquet-backed."""
    try:
        file_metadata = docs.metadataColumn("_metadata")
        docs.select(file_metadata["row_index"])
    except AnalysisException:
        return [monotonically_increasing_id()]
    # Part numbers from 100,000 up exceed the zero padding, so sorting by file name alone gives the wrong order.
    part_number = regexp_extract(
        file_metadata["file_name"], r"^part-(\d+)", 1
    ).try_cast("long")
    return [
        zeroifnull(part_number),
        file_metadata["file_name"],
        file_metadata["row_index"],
    ]
