"""Jobs that run each operator on a full table in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    xxhash64,
)

from ledgerdock.llm.columns import sanitize_text
from ledgerdock.llm.decontamination import find_leaks, flag_leaks
from ledgerdock.llm.html_extraction import extract_main_text
from ledgerdock.llm.language_id import fit_language_model, predict_language
from ledgerdock.llm.packing import pack_best_fit
from ledgerdock.llm.sharding import assign_shards
from ledgerdock.llm.simhash import near_duplicate_groups
from ledgerdock.llm.token_files import (
    SequenceLayout,
    read_token_files,
    write_token_files,
)
from ledgerdock.llm.tokenizing import read_vocabulary, token_count
from ledgerdock.llm.toxicity import (
    THRESHOLD,
    ToxicityChain,
    category_probabilities,
    fit_toxicity_chain,
)
from ledgerdock.llm.url_filter import UrlRule, classify_urls, url_path
from ledgerdock.runtime.workspace import new_output_path

SHARDS = 24
LAYOUT = SequenceLayout(end_id=2, length=2048)

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# Reference implementation of ``detect_benchmark_leaks`` in plain DuckDB SQL, without sketches.
BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION SELECT true, item_id, text FROM benchmark
), spelt AS (
    SELECT is_item, id, md5(text) AS version, regexp_extract_all(
        regexp_replace(lower(text), '[\x{3040}-\x{30ff}\x{3400}-\x{9fff}]', ' \0 ', 'g'),
        '[\pL\pM\pN\x{3040}-\x{30ff}\x{3400}-\x{9fff}]+'
    ) AS words
    FROM texts
), shingles AS (
    SELECT is_item, id, version, len(phrases) AS size, unnest(phrases) AS shingle
    FROM (
        SELECT *, list_distinct([
            concat_ws(' ', w[1], w[2], w[3], w[4], w[5])
            FOR w IN list_zip(words, words[2:], words[3:], words[4:], words[5:])
        ][:greatest(len(words) - 4, 1)]) AS phrases
        FROM spelt
    )
), leaks AS (
    SELECT doc.id AS doc_id, item.id AS item_id, count(*) / item.size AS containment
    FROM shingles doc JOIN shingles item USING (shingle)
    WHERE item.is_item AND NOT doc.is_item
    GROUP BY doc.id, item.id, item.version, item.size
    HAVING containment >= 0.8
)
SELECT doc_id, count(containment) > 0 AS contaminated, coalesce(max(containment), 0) AS containment,
    list_sort(list_distinct(list(item_id))) AS item_ids
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id among its near duplicates."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    Labels are keyed by document, so pages are joined to them on the document id at the end of the
    URL path. A page is bad if its document is toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages")
    doc_id = regexp_extract(url_path(col("url")), r"/(\d+)(?:\.\w+|/)?$", 1).try_cast(
        "long"
    )
    labeled_urls = (
        pages.select("url", doc_id.alias("doc_id"))
        .join(
            read_table(spark, data_dir, "labels").select("doc_id", "quality", "toxic"),
            "doc_id",
        )
        .selectExpr("url", "quality = 0 OR toxic = 1 AS bad")
    )
    return classify_urls(pages, labeled_urls, URL_RULES)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and the classifier chain's category probabilities."""
    docs = read_table(spark, data_dir, "documents")
    chain = train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", category_probabilities(chain, col("text")).alias("chance")
    )
    return scored.select(
        "doc_id",
        (col("chance.toxic") > THRESHOLD).alias("toxic"),
        col("chance.toxic").alias("toxic_score"),
        col("chance.spam").alias("spam_score"),
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityChain:
    """Fit a classifier chain on the two labeled categories: spam (low quality), then toxic."""
    categories = labels.selectExpr(
        "doc_id", "quality = 0 AS spam", "toxic = 1 AS toxic"
    )
    return fit_toxicity_chain(docs, categories, ["spam", "toxic"])


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_language_model(docs.filter(~held_out))
    prediction = predict_language(model, col("text"))
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select("doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score")


def detect_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark items it contains."""
    docs = read_table(spark, data_dir, "documents")
    return flag_leaks(docs, find_leaks(docs, read_table(spark, data_dir, "benchmark")))


def build_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in the packed training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pack by exact token count plus one EOS token. Identical texts form a duplicate cluster."""
    n_tokens = token_count(read_vocabulary(tokenizer_path)) + 1
    cluster = xxhash64(sanitize_text())
    items = docs.select(
        "doc_id", n_tokens.alias("n_tokens"), "source", cluster.alias("cluster")
    )
    return pack_best_fit(items, LAYOUT.length)


def build_shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest with each document's shard, slot, size and checksum.

    The size is the text's byte length (0 for null) plus 8 bytes for the id. Shards are balanced by
    row count (``rows``), so the shard count is not meant to grow and ``grown_shard`` is null.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text_bytes = coalesce("text", lit("")).cast("binary")
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def export_token_files_with_checksums(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    output = output or new_output_path(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, output, read_vocabulary(tokenizer_path), LAYOUT)
    return read_token_files(spark, output).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )
