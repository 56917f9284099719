"""Queries that run each operator with production parameters on a full table in a data directory.

Large outputs are reduced to digests. The SQL constants are the equivalent DuckDB queries, for
results that can be expressed in plain SQL.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, sha2, size, stack

from gridhaul.llm import (
    alignment,
    bpe,
    exact_dedup,
    line_dedup,
    lm_scoring,
    near_dedup,
    packing,
    periodic_runs,
    search,
    sharding,
    toxicity,
    url_filter,
)
from gridhaul.llm.frames import ascii_lower, text_or_empty
from gridhaul.llm.kernels.lexical_model import LexicalModel
from gridhaul.llm.kernels.prefixes import NgramSimilarity
from gridhaul.llm.ngram_join import NgramJoin

PACKING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "word_bpe_49k.json"
ALIGNED_VOCABULARY = "byte_bpe_50k.json"
ALIGNED_PIECES = "piece_bpe_32k.model"
JOIN_SIMILARITY = NgramSimilarity(words=3, percent=90)
SEQUENCE_TOKENS = 2048
SHARDS = 16
NEIGHBOURS, QUERY_SPACING = 5, 50
URL_RULES = (
    ("org", "/", url_filter.ALLOW),
    ("example.org", "/es/", url_filter.BLOCK),
    ("example.org", "/en/1", url_filter.BLOCK),
    ("com", "/fr/", url_filter.ALLOW),
    ("com", "/de/", url_filter.BLOCK),
)

_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')".format
)
_TEXT = _LOWER("coalesce(text, '')")

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_TEXT} AS lowered FROM documents)
WINDOW copies AS (PARTITION BY lowered)
"""

_SIMILARITY_CTES = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({text}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i:i + {words} - 1], ' ')
        FOR i IN range(1, greatest(len(words) - {words}, 0) + 2)
    ]) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= {percent} * (x.n + y.n - shared.n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)""".format

NEAR_DUPLICATES_SQL = f"""{_SIMILARITY_CTES(text=_TEXT, words=5, percent=75)}
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

SIMILAR_DOCUMENTS_SQL = f"""{_SIMILARITY_CTES(text=_TEXT, words=3, percent=90)}
SELECT doc_id, n AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id AND b <> a) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""

URL_VERDICTS_SQL = f"""
WITH rules (domain, start, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT page_id, {_LOWER("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || start AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || start) DESC) = 1
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return packing_plan(read_corpus_table(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring ASCII case."""
    digest = sha2(ascii_lower(text_or_empty()), 256).alias("text_sha256")
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", digest)
    marked = exact_dedup.mark_exact_duplicates(docs)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a 75% Jaccard threshold on 5-word shingles."""
    marked = near_dedup.mark_near_duplicates(read_corpus_table(spark, data_dir))
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a quarter of the labels."""
    model = train_toxicity_model(spark, data_dir)
    return toxicity.score_toxicity(read_corpus_table(spark, data_dir), model).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by integer inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", search.quantise("embedding").alias("vector"))
    return search.top_k(
        vectors.where(col("vec_id") % QUERY_SPACING == 0), vectors, NEIGHBOURS
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and matching rule from `URL_RULES`; unmatched URLs are allowed."""
    rules = spark.range(1, numPartitions=1).select(
        stack(
            lit(len(URL_RULES)), *(lit(field) for rule in URL_RULES for field in rule)
        )
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(
        pages, rules.toDF("host", "path", "verdict")
    ).drop("url")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to sixteen shards of nearly equal byte size, co-locating duplicates."""
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", checksum)
    return sharding.shard_documents(docs, SHARDS, with_text=False).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines within edit distance 2 of an earlier line, and list each document's removals."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return line_dedup.drop_duplicate_lines(docs).withColumn(
        "n_removed", size("removed")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 80% of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    is_holdout = _in_fold(1, of=5)
    model = lm_scoring.train_language_model(docs.where(~is_holdout))
    return lm_scoring.score_documents(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir)
    tokenizer = bpe.load_tokenizer(ENCODING_VOCABULARY)
    return bpe.encode_documents(docs, tokenizer, round_trip=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at a 90% Jaccard threshold on 3-grams."""
    marked = NgramJoin(read_corpus_table(spark, data_dir), JOIN_SIMILARITY).marked()
    return marked.select("doc_id", "n_shingles", "component_id", "n_links")


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two vocabularies and score the links by frequency."""
    tokenizer_a = bpe.load_tokenizer(ALIGNED_VOCABULARY)
    tokenizer_b = alignment.load_sentencepiece_tokenizer(ALIGNED_PIECES)
    aligned = alignment.align_tokens(
        read_corpus_table(spark, data_dir), tokenizer_a, tokenizer_b, with_tokens=False
    )
    hashed = aligned.withColumn(
        "groups", expr("IF(n_groups = 0, '', sha2(groups, 256))")
    )
    return alignment.score_links(hashed).selectExpr(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        *alignment.LINK_SCORE_COLUMNS,
        "groups AS groups_sha256",
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's run count, max-exponent run, and digests of runs and collapsed text."""
    run_lines_expr = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n')"
    doc_runs = periodic_runs.find_runs(docs).withColumn(
        "best", periodic_runs.max_exponent_run()
    )
    return doc_runs.selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "best.*",
        "1000 * best.length div best.period AS exponent_milli",
        f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> LexicalModel:
    """Train the toxicity classifier on the labels in `data_dir`, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~_is_toxicity_holdout())
    return toxicity.train_classifier(read_corpus_table(spark, data_dir), labels)


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return the packed pieces of `docs`, with token ids replaced by a checksum."""
    pieces = packing.split_documents(
        docs, bpe.load_tokenizer(PACKING_VOCABULARY), SEQUENCE_TOKENS
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, SEQUENCE_TOKENS)


def _is_toxicity_holdout() -> Column:
    return _in_fold(2, of=4)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo `of` equals `fold`; null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
