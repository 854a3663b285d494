"""From raw documents to packed training sequences.

The stages run in order, each on all that the one before kept:

1. toxicity: documents that the classifier rejects go;
2. near_duplicates: one document of each group of near-duplicates stays;
3. repeated_text: passages of about 50 words or more that occur elsewhere are cut out;
4. pseudonyms: personal data is replaced by format-preserving pseudonyms;
5. packing: what is left is tokenised and packed into sequences of 2048 tokens.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last
return documents, with every column they had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domus.llm.jobs import pseudonym_key, tokenizer_file
from domus.llm.near_duplicates import without_near_duplicates
from domus.llm.packing import pack_documents
from domus.llm.pseudonyms import pseudonymise
from domus.llm.repeated_text import remove_repeated_text
from domus.llm.toxicity import toxicity_score, train_toxicity
from domus.session import work_dir
from domus.sources.tables import read_table


#: Bytes from which a passage that occurs elsewhere is cut: 50 words take about as many.
REPEATED_BYTES = 280


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = train_toxicity(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                           read_table(spark, data_dir, "labels"))
    return docs.filter(toxicity_score(model, "text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A cut can fall inside a character; what is left of that character goes too."""
    # Other columns may have the names of the operator's results, so they are numbered meanwhile.
    names = [c if c.lower() in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)]
    left = F.transform(F.array(F.col("text").cast("binary")), lambda raw: _without(raw, F.col("removed")))[0]
    cut = remove_repeated_text(docs.toDF(*names), length=REPEATED_BYTES).withColumn(
        "text", F.when(F.size("removed") > 0, left).otherwise(F.col("text")))
    return _measured(cut.select(*names).toDF(*docs.columns))


def _without(raw: Column, removed: Column) -> Column:
    """The text of ``raw`` without the stretches ``removed``, each widened to whole characters."""

    def widened(at: Column, step: int) -> Column:
        """``at``, or the nearest end of a character in the direction of ``step``."""
        inside = lambda n: F.hex(F.substring(raw, at + n * step + 1, F.lit(1))).between("80", "BF")
        return at + step * F.when(~inside(0), 0).when(~inside(1), 1).when(~inside(2), 2).otherwise(3)

    begins = F.concat(F.array(F.lit(0)), F.transform(removed, lambda s: widened(s["end"].cast("int"), 1)))
    ends = F.concat(F.transform(removed, lambda s: widened(s["start"].cast("int"), -1)), F.array(F.octet_length(raw)))
    return F.array_join(F.zip_with(begins, ends, lambda a, b: F.substring(
        raw, a + 1, F.greatest(b - a, F.lit(0))).cast("string")), "")


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return _measured(pseudonymise(docs, pseudonym_key()))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", cut_repeated_text),
    ("pseudonyms", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result is stored and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
