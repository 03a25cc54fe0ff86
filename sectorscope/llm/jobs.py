"""Ready-made corpus jobs, ``job(spark, tables_dir) -> DataFrame``, with production settings.

Each applies one operator to a whole table.  Long outputs (ids, texts) are reduced to counts and digests,
which are cheap to compare between runs.  Tokenizer files are read from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.llm import (
    bpe, chat, exact_dedup, language_id, lexical_search, ngram_join, packing, personal_data, prefix_tree, quality_model,
    quality_rules, repeated_strings, secret_scan,
)
from sectorscope.session import scratch_path
from sectorscope.sources.tables import read_table, write_and_reload

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
BYTE_PAIR_FILE = "byte_bpe_50k.json"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which row of each group stays."""
    return exact_dedup.duplicate_groups(read_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    ranks = tokenizer_file(MULTILINGUAL_RANKS)
    decoded = bpe.decode_documents(bpe.encode_documents(read_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: where each piece lies, and a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(BYTE_PAIR_FILE))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Formatted conversations, summed up by what can be read back from them: the turns, and the text to be learned."""
    return chat.read_back(chat.format_conversations(turns, tokenizer_file(BYTE_PAIR_FILE)))


def conversation_prefixes(conversations: DataFrame) -> DataFrame:
    """The openings that conversations (``conv_id, turns``) share: members, branches, and characters saved by sharing."""
    paths = write_and_reload(prefix_tree.encoded(conversations), scratch_path(conversations.sparkSession, "turn-paths"))
    ends = prefix_tree.end_digests(prefix_tree.end_keys(paths))
    return prefix_tree.prefix_nodes(paths).join(ends, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def is_held_out(doc_id: str = "doc_id"):
    """A quarter of all documents, by a checksum of their id, is never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def identified_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    net = language_id.learn(docs.where(~is_held_out()).select("doc_id", "text", "lang"))
    found = language_id.identify(docs, net)
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets."""
    return secret_scan.summed_up(secret_scan.find_secrets(read_table(spark, tables_dir, "documents")))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data.summed_up(personal_data.find_personal_data(read_table(spark, tables_dir, "documents")))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts, distances from the language's usual text, and the verdict for every document."""
    return quality_rules.judge(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.75 or more."""
    return ngram_join.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    items = read_table(spark, tables_dir, "benchmark")
    return lexical_search.search(lexical_search.build_index(read_table(spark, tables_dir, "documents"), items), items)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, first copies included, and a digest of the rest."""
    cut = repeated_strings.cut_repeats(read_table(spark, tables_dir, "documents"), keep_first=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def perplexity_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's perplexity under a model of the documents labelled good, and whether it is kept."""
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1")
    return quality_model.classify(read_table(spark, tables_dir, "documents"), trusted)
