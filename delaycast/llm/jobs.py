"""Jobs over the text tables of a data folder, one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.config import new_work_dir
from delaycast.llm import (
    bpe,
    collocations,
    decontamination,
    language,
    mixing,
    near_duplicates,
    pages,
    quality,
    suffix_tree,
    token_files,
    top_k,
    toxicity,
)
from delaycast.llm.byte_level import ByteLevelTokenizer
from delaycast.llm.shared import fold
from delaycast.sources.tables import read_table

#: Tokenizer file, in the folder that TOKENIZER_DIR names.
TOKENIZER_FILE = "byte_bpe_50k.json"


def _tokenizer() -> ByteLevelTokenizer:
    return ByteLevelTokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def encode_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again: its token count, and checksums of its ids and of the text."""
    return encoded_digests(read_table(spark, tables_dir, "documents"))


def encoded_digests(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded text of each document; the ids too, if asked for."""
    tokenizer = _tokenizer()
    lexicon = bpe.Lexicon.build(docs.sparkSession, tokenizer, bpe.piece_counts(docs, tokenizer))
    decoded = bpe.decode_ids(bpe.encode_texts(docs, lexicon), tokenizer)
    return decoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *(["ids"] if with_ids else []),
    )


def token_files_of_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to binary files and look each document up in them."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "tokens")
    token_files.write_token_files(docs, folder, _tokenizer(), end_id=0)
    found = token_files.read_token_files(docs, folder)
    return found.select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def languages_of_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; a fifth of them is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit_language_model(docs.filter(fold("doc_id", 5) != 0))
    found = language.identify_language(docs, model, keep=["doc_id"])
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "accepted")


def toxicity_of_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of them is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").filter(fold("doc_id", 5) != 0)
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels), keep=["doc_id"])
    held_out, predicted = (fold("doc_id", 5) == 0).alias("held_out"), (F.col("score") >= 0.5).cast("int").alias("predicted")
    return found.select("doc_id", held_out, "score", predicted)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to their sources' target weights: the words that the mix takes of each."""
    found = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def near_duplicates_of_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose five-word shingles are 75 % alike; one of each group is kept."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a language model; a seventh of them is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    found = suffix_tree.score_texts(docs, fold("doc_id", 7) != 2)
    return found.withColumn("held_out", fold("doc_id", 7) == 2)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every 50th embedding the five others with the highest inner product, in steps of 1/256."""
    rows = read_table(spark, tables_dir, "embeddings")
    value = F.transform("embedding", lambda x: x.cast("double"))
    whole = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.filter(whole).select("vec_id", F.transform(value, lambda x: F.floor(x * 256)).alias("vector"))
    return top_k.top_inner_products(vectors, F.col("vec_id") % 50 == 0)


def quality_of_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality, with its source as the site and the source's languages as sections."""
    docs = read_table(spark, tables_dir, "documents")
    found = quality.score_quality(docs, read_table(spark, tables_dir, "labels"), ["source", "lang"])
    return found.withColumn("keep", F.col("score") >= 0.5)


def quality_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every web page's quality, with its host as the site and the first folder of its path as the section."""
    found = pages.score_pages(*(read_table(spark, tables_dir, x) for x in ("pages", "documents", "labels")))
    return found.withColumn("keep", F.col("score") >= 0.5)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is text of benchmark items, and a checksum of the items' ids."""
    items = read_table(spark, tables_dir, "benchmark")
    found = decontamination.mark_passages(read_table(spark, tables_dir, "documents"), items, keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def phrases_of_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    found = collocations.top_phrases(collocations.mine_phrases(read_table(spark, tables_dir, "documents")))
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
