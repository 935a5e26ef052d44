"""From raw documents to packed training sequences, in five stages.

Each stage reads the documents that the one before it kept, with the columns of ``documents``, and is written
as Parquet before the next begins, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import language, mixing, near_duplicates, packing, personal_data
from tidemark.llm.tokens import tokenizer_file
from tidemark.session import run_folder
from tidemark.sources import read_table

SOURCE_WEIGHTS = [5, 2, 1]
MIX_SHARE = 1.5


def numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns named by number, which clash with none that an operator adds, and the number of each name."""
    names = {name: f"c{k}" for k, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def renamed(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    """The numbered columns under their own names."""
    return docs.select(*[F.col(number).alias(name) for name, number in names.items()])


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or letters, whose language cannot be told, and fill in missing languages.

    Repeated rows are judged one by one. If nothing is labelled, missing languages stay missing.
    """
    model = language.fit(docs, F.col("lang"))
    if not model[0]:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    rows, names = numbered(docs)
    told = language.predict(rows, model, text=names["text"], keep=tuple(rows.columns)).filter(F.col("lang_pred") != language.UNDETERMINED)
    return renamed(told.withColumn(names["lang"], F.coalesce(names["lang"], "lang_pred")), names)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles overlap by 80%.

    Rows are told apart by id and text: of repeated rows one stays, and different texts of one id are judged each for itself.
    """
    rows, names = numbered(docs)
    rows = rows.withColumn("key", F.xxhash64(names["doc_id"], names["text"]))
    found = near_duplicates.near_duplicates(rows, doc_id="key", text=names["text"])
    left = rows.join(found.filter("not kept").select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti")
    # Rows of one key lie together after the join, so naming it too saves another shuffle of all texts.
    return renamed(left.dropDuplicates(["key", names["doc_id"], names["text"]]), names)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials by their kind; every row stays, null texts too."""
    rows, names = numbered(docs)
    clean = personal_data.redact(personal_data.find_personal_data(rows, names["text"]), names["text"])
    return renamed(clean, names).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words follow their weights."""
    return mixing.mixed_documents(docs, SOURCE_WEIGHTS, MIX_SHARE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2,048."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs, folder = read_table(spark, sf_dir, "documents", False), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
