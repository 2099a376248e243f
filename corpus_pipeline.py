"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's output. The first four filter rows without changing the
columns. See the underlying operators for how null, duplicate and empty inputs are handled.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditloom import cli
from creditloom.llm.byte_pairs import Vocabulary
from creditloom.llm.decontamination import drop_contaminated
from creditloom.llm.exact_copies import drop_exact_duplicates
from creditloom.llm.jobs import train_quality_model, read_corpus_table
from creditloom.llm.near_copies import drop_near_duplicates
from creditloom.llm.packing import tokenize_into_pieces, pack_pieces
from creditloom.llm.quality import drop_low_quality
from creditloom.sources.tables import table_path, get_tables_fingerprint
from creditloom.sources.workspace import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in `sf_dir`.

    Null or blank text is scored with the mean label. If there are no labels, all rows are kept.
    """
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest ID. Null and empty text are treated as equal."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster. Rows with no words or no ID are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item from `sf_dir`. Rows with null text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into one row per sequence with its IDs. Null text counts as empty."""
    return pack_pieces(tokenize_into_pieces(docs, Vocabulary.load(spark))).sequences()


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("ngram_jaccard_join", dedup_near),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir`, checkpointing each stage.

    Outputs are saved by stage name under `out_dir`, or under a new subdirectory of the shared
    directory. Rerunning with the same `out_dir` skips completed stages if the inputs are unchanged.
    """
    workspace = Workspace(spark, out_dir)
    fingerprint = get_tables_fingerprint(
        spark, sf_dir, "documents", "labels", "benchmark"
    )
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = workspace.stage(name, partial(stage, spark, docs, sf_dir), fingerprint)
    return docs


if __name__ == "__main__":
    cli.main(parser=cli.build_parser({"Pipeline": [run]}, "corpus_pipeline.py"))
