"""Queries that run the corpus operators on a directory of tables, with compact, comparable results.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ditchbook.llm import (
    byte_bpe,
    embedding_dedup,
    language_id,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    simhash,
    url_filter,
    warc,
)
from ditchbook.llm.pii_mentions import BASE_KINDS
from ditchbook.sources import files, scratch

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

SITE_RULES = """
    VALUES
        ('org', '/', 'allow'),
        ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'),
        ('com', '/de/', 'block')
    AS rules (host, path, verdict)
"""

# The minimum split size Spark uses when reading files.
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if it is too small to use all cores."""
    path = f"{data_dir.rstrip('/')}/{table_name}.parquet"
    df = spark.read.parquet(files.escape(path))
    parallelism = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= parallelism:
        return df
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    if fs.getContentSummary(hadoop_path).getLength() >= parallelism * _MIN_SPLIT_BYTES:
        return df
    return df.repartition(parallelism)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    vocabulary = byte_bpe.Vocabulary.load(_tokenizer_file(tokenizer_dir, RANK_FILE))
    docs = read_corpus_table(spark, data_dir, "documents")
    return byte_bpe.encode_and_decode(docs, vocabulary).selectExpr(
        "doc_id",
        "octet_length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count format-detected PII per document and list all spans, including bootstrapped ones."""
    annotated = pii.find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    base_spans = F.filter("spans", lambda span: span["base"])
    return annotated.select(
        "doc_id",
        *(
            _count_occurrences(base_spans["kind"], kind).alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings linked by cosine similarity >= 0.95, and keep the first of each group."""
    return embedding_dedup.link_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels from training."""
    held_out = _in_fold(1, 3)
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = quality_classifier.fit_quality_model(docs, labels)
    scored = quality_classifier.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_for_training(docs, tokenizer_dir).drop("ids")


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences, returning pieces with token IDs and checksums."""
    tokenizer_file = _tokenizer_file(tokenizer_dir, PACKING_TOKENIZER)
    packed = packing.pack_documents(docs, tokenizer_file, END_OF_DOCUMENT, by_word=True)
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = language_id.fit_language_model(docs.filter("NOT held_out"))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip all pages through WARC, returning payload sizes, digests and record metadata.

    Archives are written to ``archives`` under ``output_dir``. Any corrupt data is quarantined in
    the sibling ``gaps`` directory.
    """
    base_dir = output_dir or scratch.new_scratch_path(spark, "output")
    pages = read_corpus_table(spark, data_dir, "pages")
    warc.write_archives(pages, f"{base_dir}/archives", captured_at=datetime.now(UTC))

    with_digests = warc.read_archives(spark, f"{base_dir}/archives").withColumns(
        {
            "payload_bytes": F.length("payload").cast("long"),
            "payload_digest": F.sha2("payload", 256),
            "payload": F.when(F.col("problem").isNotNull(), F.col("payload")),
        }
    )
    records = warc.quarantine_gaps(
        scratch.materialize(with_digests.drop("headers")), f"{base_dir}/gaps"
    )
    resolved = warc.resolve_revisits(records, ["payload_bytes", "payload_digest"])
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, blocked_urls: DataFrame | None = None
) -> DataFrame:
    """Apply the site rules to each page's URL, falling back to ``blocked_urls`` if none match."""
    pages = read_corpus_table(spark, data_dir, "pages")
    results = url_filter.apply_url_rules(pages, spark.sql(SITE_RULES), blocked_urls)
    return results.select("page_id", "host", "path", "rule", "verdict")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each document and return the results with their metrics."""
    results = quality_rules.apply_rules(read_corpus_table(spark, data_dir, "documents"))
    base_rules = F.lit([rule.name for rule in quality_rules.BASE_RULES])
    return results.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _count_occurrences(values: Column, target: str) -> Column:
    return F.size(F.filter(values, lambda value: value == target)).cast("long")


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by kind and start."""

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            F.array_position(F.lit(list(BASE_KINDS)), span["kind"]),
            span["start"],
            F.concat_ws(":", span["kind"], span["start"], span["end"]).alias("text"),
        )

    return F.array_join(F.sort_array(F.transform(spans, with_sort_key))["text"], ",")
