"""Jobs over books stored as physical lines ``(book_id, line_no, value)``.

Every job takes the Spark session and the folder holding the tables, and
returns a DataFrame. Jobs that write a table publish a new version of it under
``out_root`` (default: the session's work folder) and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approx, entities, passages, sentences, sentiment, word_index, word_pairs, words
from ..session import dataset_path
from ..sources.tables import publish, read_table, spark_read_version

DEFAULT_ENTITY = "orla"
CHUNK_SIZE = 500
DEFAULT_PHRASES = ("brave Orla", "never a kind word")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_lines")


def _watched(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.entity_list(read_table(spark, data_dir, "watchlist"))


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def sentence_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(book_id, sentence_no, line_no, text)``: non-empty fragments in reading order."""
    return sentences.numbered_sentences(_lines(spark, data_dir))


def scored_sentence_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences with ``sentiment`` and ``n_matched``."""
    return sentiment.score_sentiment(
        sentence_table(spark, data_dir), "text", _lexicon(spark, data_dir), keys=("book_id", "sentence_no")
    )


def book_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every physical line as stored, in book and line order."""
    return _lines(spark, data_dir).select("book_id", "line_no", "value").orderBy("book_id", "line_no")


def book_lines_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines other than the empty string; blank lines and lone CRs stay."""
    return words.drop_empty(_lines(spark, data_dir), "value").select("book_id", "line_no", "value")


def book_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(book_id, line_no, pos, word)``: one row per word occurrence."""
    return words.word_tokens(_lines(spark, data_dir), "value", keys=("book_id", "line_no"))


def book_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, count)`` over all books, stop words included."""
    return words.word_counts(_lines(spark, data_dir), "value")


def book_word_index(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write ``(word, book_id, count, lines)``, where every word of the books occurs, and return it."""
    root = out_root or dataset_path(spark, data_dir, "tables", "book_word_index")
    return spark_read_version(spark, publish(word_index.word_index(_lines(spark, data_dir)), root))


def book_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(first_word, second_word, count, expected, strength)`` of neighbours that meet more often than by chance."""
    return word_pairs.collocations(_lines(spark, data_dir), "value")


def book_passage_search(spark: SparkSession, data_dir: str, phrases: Sequence[str] = DEFAULT_PHRASES, k: int = 10) -> DataFrame:
    """``(phrase, rank, book_id, sentence_no, text, score)``: the ``k`` sentences that best match each phrase."""
    return passages.search(sentence_table(spark, data_dir), phrases, ("book_id", "sentence_no"), k=k)


def book_top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """``(rank, word, count)``: the ``k`` most frequent words, ties by word."""
    counts = book_word_counts(spark, data_dir)
    return words.top_k(counts, [F.col("count").desc(), F.col("word").asc()], k)


def book_watch_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, count)``: whole-word occurrences of each watched name that occurs."""
    return words.term_counts(_lines(spark, data_dir), "value", _watched(spark, data_dir))


def book_term_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences that are watched names, as ``(book_id, line_no, pos, word)``."""
    tokens = book_word_tokens(spark, data_dir)
    return words.keep_terms(tokens, "word", _watched(spark, data_dir))


def book_sentences(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the sentence table and return it."""
    root = out_root or dataset_path(spark, data_dir, "tables", "book_sentences")
    path = publish(sentence_table(spark, data_dir), root)
    return spark_read_version(spark, path)


def sentence_chunks(spark: SparkSession, data_dir: str, size: int = CHUNK_SIZE) -> DataFrame:
    """``(book_id, sentence_no, chunk)`` with ``chunk = sentence_no div size``."""
    table = sentences.with_chunk(sentence_table(spark, data_dir), size=size)
    return table.select("book_id", "sentence_no", "chunk")


def sentences_mentioning_entity(spark: SparkSession, data_dir: str, entity: str = DEFAULT_ENTITY) -> DataFrame:
    """Sentences containing ``entity`` as a substring, numbered as before filtering."""
    found = sentences.mentioning(sentence_table(spark, data_dir), "text", entity)
    return found.select("book_id", "sentence_no", "text")


def book_entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(book_id, sentence_no, entity)`` for every watched name found in a sentence."""
    return entities.entity_mentions(sentence_table(spark, data_dir), _watched(spark, data_dir))


def book_entity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(book_id, sentence_no, entity_a, entity_b)`` for names sharing a sentence."""
    return entities.entity_pairs(sentence_table(spark, data_dir), _watched(spark, data_dir))


def entity_cooccurrence_top(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """``(rank, entity_a, entity_b, pair, count)``: the ``k`` pairs sharing most sentences."""
    counts = entities.cooccurrence(book_entity_pairs(spark, data_dir))
    order = [F.col("count").desc(), F.col("entity_a").asc(), F.col("entity_b").asc()]
    return words.top_k(counts, order, k)


def sentence_sentiment_scores(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the scored sentence table ``(book_id, sentence_no, text, sentiment, n_matched)``."""
    scored = scored_sentence_table(spark, data_dir).select("book_id", "sentence_no", "text", "sentiment", "n_matched")
    root = out_root or dataset_path(spark, data_dir, "tables", "sentence_sentiment")
    return spark_read_version(spark, publish(scored, root))


def _entity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mention with its sentence's ``sentiment``; sentences that name nobody aren't scored."""
    mentions = entities.entity_mentions(sentence_table(spark, data_dir), _watched(spark, data_dir), carry=("text",))
    return sentiment.score_sentiment(mentions, "text", _lexicon(spark, data_dir), keys=("book_id", "sentence_no", "entity"))


def entity_sentiment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(rank, entity, avg_sentiment, sentences)`` from most positive to most negative."""
    per_entity = _entity_scores(spark, data_dir).groupBy("entity").agg(
        F.avg("sentiment").alias("avg_sentiment"), F.count(F.lit(1)).alias("sentences")
    )
    return words.top_k(per_entity, [F.col("avg_sentiment").desc(), F.col("entity").asc()], None)


def entity_sentiment_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(book_id, entity, avg_sentiment, sentences)`` for names mentioned in a book."""
    return _entity_scores(spark, data_dir).groupBy("book_id", "entity").agg(
        F.avg("sentiment").alias("avg_sentiment"), F.count(F.lit(1)).alias("sentences")
    )


def entity_sentiment_timeline(
    spark: SparkSession, data_dir: str, entity: str = DEFAULT_ENTITY, size: int = CHUNK_SIZE
) -> DataFrame:
    """``(book_id, chunk, avg_sentiment, sentences)`` of one name's sentences per block.

    Sentences are numbered first, then filtered to the name, then scored, so
    only the name's sentences pay for scoring.
    """
    found = sentences.mentioning(sentence_table(spark, data_dir), "text", entity)
    scored = sentiment.score_sentiment(found, "text", _lexicon(spark, data_dir), keys=("book_id", "sentence_no"))
    chunked = sentences.with_chunk(scored, size=size)
    return chunked.groupBy("book_id", "chunk").agg(
        F.avg("sentiment").alias("avg_sentiment"), F.count(F.lit(1)).alias("sentences")
    )


def space_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(token, count)`` of tokens split at single spaces."""
    return words.space_token_counts(_lines(spark, data_dir), "value")


def space_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``(distinct_tokens, tokens)`` of space-split tokens."""
    return words.vocabulary_size(words.space_token_table(_lines(spark, data_dir), "value"), "token")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(book_id, approx_distinct, words)``: estimated distinct and exact total words per book."""
    tokens = book_word_tokens(spark, data_dir)
    return approx.approx_distinct_per_group(tokens, ["book_id"], "word")


def entity_cooccurrence_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(book_id, entity_a, entity_b, pair, count)``: sentences each pair shares, per book."""
    pairs = book_entity_pairs(spark, data_dir)
    counts = pairs.groupBy("book_id", "entity_a", "entity_b").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        "book_id", "entity_a", "entity_b", entities.pair_label(F.col("entity_a"), F.col("entity_b")).alias("pair"), "count"
    )
