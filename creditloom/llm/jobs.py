"""Jobs that run the text operators on the tables in a data directory with production defaults."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.byte_pairs import Vocabulary
from creditloom.llm.decontamination import flag_contaminated
from creditloom.llm.exact_copies import (
    fold_case_and_spacing,
    mark_duplicates,
    unchanged,
)
from creditloom.llm.incidence import BLOCK_TEXT_BYTES
from creditloom.llm.licenses import MIN_COVERAGE, scan_licenses
from creditloom.llm.near_copies import (
    SHINGLE_WORDS,
    SIMILARITY_PERCENT,
    find_near_duplicate_groups,
)
from creditloom.llm.packing import (
    EOS_TOKEN_ID,
    SEQUENCE_TOKENS,
    tokenize_into_pieces,
    pack_pieces,
)
from creditloom.llm.quality import (
    MIN_QUALITY_SCORE,
    MAX_EXAMPLES,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from creditloom.llm.repeated_lines import WINDOW_LINES, remove_repeated_lines
from creditloom.llm.repeated_passages import (
    MIN_PASSAGE_BYTES,
    MIN_PASSAGE_WORDS,
    remove_repeated_passages,
)
from creditloom.llm.token_counts import TOKEN_LIMIT, count_tokens
from creditloom.llm.url_filter import apply_url_rules
from creditloom.sources.files import read_csv
from creditloom.sources.tables import create_local_table, table_path

# Read schemas, limited to the columns that the jobs use.
SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string",
}
RULE_SCHEMA = "host string, path string, verdict string"
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the required columns of a corpus table."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out to evaluate the quality classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def train_quality_model(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit the quality classifier on the labelled documents that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_quality_model(_read_documents(spark, data_dir), labels, max_examples)


def url_verdicts(
    spark: SparkSession, data_dir: str, *, rules_dir: str | None = None
) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL.

    If `rules_dir` is set, its CSV files (host, path, verdict) replace the built-in rules.
    """
    if rules_dir:
        rules = read_csv(spark, rules_dir, RULE_SCHEMA, multiline=False)
    else:
        rules = create_local_table(spark, URL_RULES, RULE_SCHEMA)
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)


def quality_scores(
    spark: SparkSession, data_dir: str, *, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Score every document's quality with a model trained without the held-out labels."""
    model = train_quality_model(spark, data_dir, max_examples)
    return score_quality(_read_documents(spark, data_dir), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def license_scan(
    spark: SparkSession, data_dir: str, *, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """Detect the licenses in each document and report the most restrictive category."""
    return scan_licenses(_read_documents(spark, data_dir), min_coverage=min_coverage)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(_read_documents(spark, data_dir), benchmark)


def exact_dedup(
    spark: SparkSession, data_dir: str, *, keep: str = "largest", fold: bool = False
) -> DataFrame:
    """Group exact duplicates, by default keeping the document with the largest id.

    If `fold` is set, case and whitespace are normalized before comparison.
    """
    normalize = fold_case_and_spacing if fold else unchanged
    return mark_duplicates(_read_documents(spark, data_dir), normalize, keep)


def jaccard_components(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    count_links: bool = True,
    block_bytes: int = BLOCK_TEXT_BYTES,
) -> DataFrame:
    """Cluster near-duplicates and count their links (default: 5-word shingles, Jaccard >= 80%)."""
    docs = _read_documents(spark, data_dir)
    return find_near_duplicate_groups(
        docs, shingle_words, percent, count_links, block_bytes
    )


def line_dedup(
    spark: SparkSession, data_dir: str, *, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove all but the first occurrence of any `window_lines` consecutive lines (default 3)."""
    return remove_repeated_lines(_read_documents(spark, data_dir), window_lines)


def substring_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    min_bytes: int = MIN_PASSAGE_BYTES,
    min_words: int = MIN_PASSAGE_WORDS,
) -> DataFrame:
    """Remove all but the first occurrence of long passages."""
    return remove_repeated_passages(
        _read_documents(spark, data_dir), min_bytes, min_words=min_words
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str | None = None,
    limit: int = TOKEN_LIMIT,
) -> DataFrame:
    """Count each document's tokens and report how much of it fits in `limit` (default 512)."""
    return count_tokens(
        _read_documents(spark, data_dir), Vocabulary.load(spark, tokenizer), limit
    )


def sequence_packing(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens (default 1024).

    Returns each piece's position and a checksum of its token ids.
    """
    vocabulary = Vocabulary.load(spark, tokenizer)
    pieces = tokenize_into_pieces(
        _read_documents(spark, data_dir), vocabulary, capacity, end_id
    )
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(checksummed, capacity).pieces()


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


JOB_GROUPS = {
    "Filters": (url_verdicts, quality_scores, license_scan, benchmark_contamination),
    "Deduplication": (exact_dedup, jaccard_components, line_dedup, substring_dedup),
    "Tokens": (token_counts, sequence_packing),
}
