"""Hand-worked cases for words, space tokens, sentences and entities."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lectern.operators import entities, sentences, words


def lines_df(spark, values, book=1):
    return spark.createDataFrame([(book, i + 1, v) for i, v in enumerate(values)], "book_id long, line_no int, value string")


def test_words_cut_at_non_ascii_word_characters(spark):
    df = lines_df(spark, ["Ann's café_1 x-y"])
    got = [r.word for r in words.word_tokens(df, "value", ["line_no"]).orderBy("pos").collect()]
    assert got == ["ann", "s", "caf", "_1", "x", "y"]


def test_word_positions_skip_leading_separators(spark):
    df = lines_df(spark, ["  --Hello, World!"])
    got = [(r.pos, r.word) for r in words.word_tokens(df, "value").orderBy("pos").collect()]
    assert got == [(0, "hello"), (1, "world")]


def test_word_counts_of_three_short_lines(spark):
    df = lines_df(spark, ["Tea and toast", "more tea; tea and jam", "jam"])
    counts = {r.word: r["count"] for r in words.word_counts(df, "value").collect()}
    assert counts == {"tea": 3, "and": 2, "jam": 2, "toast": 1, "more": 1}


def test_space_tokens_keep_leading_and_inner_empties(spark):
    df = lines_df(spark, [" a  b ", "", "   ", "X, y.\r"])
    got = sorted((r.token for r in words.space_token_table(df, "value").collect()), key=repr)
    assert sorted(["", "a", "", "b", "", "X,", "y.\r"], key=repr) == got


def test_space_vocabulary_counts_the_empty_token_once(spark):
    df = lines_df(spark, [" a  b ", ""])
    row = words.vocabulary_size(words.space_token_table(df, "value"), "token").first()
    assert (row.distinct_tokens, row.tokens) == (3, 5)


def test_drop_empty_keeps_blank_lines(spark):
    df = lines_df(spark, ["", " ", "\r", "x"])
    assert sorted(r.value for r in words.drop_empty(df, "value").collect()) == sorted([" ", "\r", "x"])


def test_top_k_breaks_ties_and_ranks(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, count long")
    got = [tuple(r) for r in words.top_k(counts, [F.col("count").desc(), F.col("word")], 3).collect()]
    assert got == [(1, "c", 5), (2, "a", 2), (3, "b", 2)]


@pytest.mark.parametrize("block_lines", [1, 2, 8192])
def test_sentence_numbers_count_empty_pieces(spark, block_lines):
    df = lines_df(spark, ["A. B.. ", "C!"])
    got = [
        (r.sentence_no, r.text)
        for r in sentences.numbered_sentences(df, block_lines=block_lines).orderBy("sentence_no").collect()
    ]
    assert got == [(0, "a"), (1, " b"), (3, " "), (4, "c")]


@pytest.mark.parametrize("block_lines", [1, 3, 7, 8192])
def test_sentence_numbers_do_not_depend_on_block_size(spark, block_lines):
    values = ["One. Two", "", "three? four! five.", "six\rseven", "x", "", "y. z.", "end"] * 5
    df = lines_df(spark, values).unionByName(lines_df(spark, values[:7], book=2))
    got = sentences.numbered_sentences(df, block_lines=block_lines, keep_empty=True)
    rows = sorted((r.book_id, r.sentence_no, r.text) for r in got.collect())
    expected = []
    for book, vals in ((1, values), (2, values[:7])):
        n = 0
        for v in vals:
            import re

            for piece in re.split(r"[.?!\r\n]", v.lower()):
                expected.append((book, n, piece))
                n += 1
    assert rows == sorted(expected)


def test_chunks_round_down(spark):
    df = spark.createDataFrame([(1, 499), (1, 500), (1, 0)], "book_id long, sentence_no long")
    got = {r.sentence_no: r.chunk for r in sentences.with_chunk(df).collect()}
    assert got == {499: 0, 500: 1, 0: 0}


def sentences_df(spark, texts):
    return spark.createDataFrame([(1, i, t) for i, t in enumerate(texts)], "book_id long, sentence_no long, text string")


def names_df(spark, names):
    return spark.createDataFrame([(n,) for n in names], "entity string")


@pytest.mark.parametrize("max_inline", [512, 0])
def test_substring_and_word_matching(spark, max_inline):
    s = sentences_df(spark, ["the planner met bo"])
    ents = entities.entity_list(names_df(spark, ["ann", "bo"]))
    sub = {r.entity for r in entities.entity_mentions(s, ents, max_inline=max_inline).collect()}
    word = {r.entity for r in entities.entity_mentions(s, ents, match="word").collect()}
    assert sub == {"ann", "bo"}
    assert word == {"bo"}


@pytest.mark.parametrize("max_inline", [512, 0])
def test_pairs_once_per_sentence(spark, max_inline):
    s = sentences_df(spark, ["cy saw bo and ann and bo", "only ann", "none"])
    ents = entities.entity_list(names_df(spark, ["Ann ", "bo", "cy", "ANN"]))
    got = sorted((r.entity_a, r.entity_b) for r in entities.entity_pairs(s, ents, max_inline=max_inline).collect())
    assert got == [("ann", "bo"), ("ann", "cy"), ("bo", "cy")]


def test_gram_join_equals_inline_matching(spark):
    texts = ["brambles and ivory", "serene seren", "orla's quill", "bo", "a", "", "tamsin tamsin ivo"]
    s = sentences_df(spark, texts)
    ents = entities.entity_list(names_df(spark, ["bram", "ivo", "seren", "orla", "quill", "bo", "a", "tamsin"]))
    inline = sorted(tuple(r) for r in entities.entity_mentions(s, ents).collect())
    joined = sorted(tuple(r) for r in entities.entity_mentions(s, ents, max_inline=0).collect())
    assert inline == joined
    assert ("bo" not in [e for _, n, e in inline if n == 4])


def test_entity_list_trims_lowercases_and_dedups(spark):
    got = sorted(r.entity for r in entities.entity_list(names_df(spark, ["Orla", "orla ", " IVO", "  "])).collect())
    assert got == ["ivo", "orla"]


def test_pair_label(spark):
    df = spark.createDataFrame([("ann", "bo")], "a string, b string")
    assert df.select(entities.pair_label(F.col("a"), F.col("b"))).first()[0] == "['ann', 'bo']"


def test_k_entities_give_all_pairs(spark):
    names = ["ab", "cd", "ef", "gh", "ij"]
    s = sentences_df(spark, [" ".join(names)])
    pairs = entities.entity_pairs(s, entities.entity_list(names_df(spark, names)))
    assert pairs.count() == len(names) * (len(names) - 1) // 2
