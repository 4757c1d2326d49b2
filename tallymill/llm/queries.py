"""Predefined corpus queries ``(spark, data_dir) -> DataFrame``, each run over a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from tallymill.llm import mixing, neighbours, packing, secret_scan, token_files
from tallymill.llm.columns import word_count
from tallymill.llm.jaccard_join import find_near_duplicate_groups
from tallymill.llm.language import identify_languages, train_language_filters
from tallymill.llm.tables import read_documents, read_table
from tallymill.llm.tokens import Encoder, tokenizer_file
from tallymill.llm.toxicity import score_toxicity, train_toxicity
from tallymill.llm.url_filter import apply_url_rules
from tallymill.operators.ordering import add_row_numbers
from tallymill.runtime.scratch import create_scratch_folder, write_scratch_table

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
# Weights are assigned round-robin to sources in code point order. The mix's total budget is
# MIX_SHARE times the corpus word count.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score, holding out a third from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _fold_id(3) == 1)
    filters = train_language_filters(docs.where(~col("held_out")))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of pattern-matched secrets, plus all secret spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    docs = read_documents(spark, data_dir)
    kinds = secret_scan.PATTERN_KINDS
    return secret_scan.find_secrets(docs, secret_scan.calibrate_cutoffs(docs)).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each one with an id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    query_vectors = vectors.where(col("vec_id") % 50 == 0)
    return neighbours.search(neighbours.build_index(vectors), query_vectors, k=5)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by Jaccard similarity >= 0.9 on three-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), width=3, threshold=0.9
    )


SIMILAR_DOCUMENT_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 1, 2)),
        lambda i: array_to_string(words[i:i + 2], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), overlapping AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT src, dst FROM overlapping JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * common >= 90 * (a.n + b.n - common)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY 1, 2
"""


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed 2,048-token training sequences."""
    return pack_for_training(read_documents(spark, data_dir), with_ids=False)


def pack_for_training(docs: DataFrame, *, with_ids: bool = True) -> DataFrame:
    """Tokenize documents with EOS token id 0, chunk them and pack the chunks into sequences."""
    encoder = Encoder(docs.sparkSession, tokenizer_file(TOKENIZER), end_id=0)
    chunks = packing.chunk_documents(docs, encoder, SEQUENCE_TOKENS, with_ids=with_ids)
    return packing.pack_sequences(chunks, SEQUENCE_TOKENS)


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    folder = create_scratch_folder(spark)
    encoder = Encoder(spark, tokenizer_file(TOKENIZER), end_id=2)
    token_files.write_tokens(read_documents(spark, data_dir), encoder, folder)
    return token_files.read_checksums(spark, folder)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, holding out a fifth of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = _fold_id(5) == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = train_toxicity(docs, labels, sparsity=1, miss_cost=5, significance=0.01)
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document by a weighted source mix, including repeats."""
    docs = _compute_document_sizes(read_documents(spark, data_dir))
    targets = _compute_mix_targets(docs)
    planned = mixing.plan_mix(docs, targets).mark(docs)
    return planned.join(targets, col("sources")[0].eqNullSafe(col("source"))).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("drawn_for")).alias("taken"),
    )


def mix_for_training(docs: DataFrame) -> DataFrame:
    """Sample the rows of the mix described by :func:`source_mix`. A document may occur twice."""
    doc_sizes = _compute_document_sizes(docs)
    rows = docs.select(
        "doc_id", array("source").alias("sources"), struct("*").alias("row")
    )
    return (
        mixing.plan_mix(doc_sizes, _compute_mix_targets(doc_sizes))
        .draw(rows)
        .select("row.*")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` and return each page's host, path, matched rule and verdict."""
    rule_structs = (struct(*map(lit, rule)) for rule in URL_RULES)
    rules = (
        spark.range(1)
        .select(inline(array(*rule_structs)))
        .toDF("host", "path", "verdict")
    )
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


PAGE_VERDICTS_SQL = f"""
WITH parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules (host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))})
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed p LEFT JOIN rules r
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    sources = array("source").alias("sources")
    return write_scratch_table(
        docs.select("doc_id", sources, word_count().alias("size"))
    )


def _compute_mix_targets(docs: DataFrame) -> DataFrame:
    sizes = write_scratch_table(mixing.compute_source_sizes(docs))
    budget = MIX_SHARE * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    ranked = add_row_numbers(sizes, [], [asc_nulls_last("source")])
    weight = lit(list(SOURCE_WEIGHTS))[
        ((col("place") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    ]
    return mixing.compute_capped_targets(
        write_scratch_table(ranked.withColumn("weight", weight)), budget
    )
