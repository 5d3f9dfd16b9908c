from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nearbite.llm import latent_space
from nearbite.llm.decontamination import (
    LeakSettings,
    common_subsequence_length,
    drop_contaminated,
    find_leaks,
)
from nearbite.llm.text_arrays import word_hashes
from nearbite.workspace import materialize
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_cjk_text,
    sort_rows,
    prose,
    table,
    add_extra_columns,
    tokenize_words,
)

ITEMS = [(n, prose(5_000 + n, 15 + n % 60)) for n in range(150)]


def make_contaminated_text(seed: int, leak: str) -> str:
    return f"{prose(seed, seed % 90)} {leak} {prose(seed + 1_000, seed % 50)}"


@given(*[st.lists(st.integers(0, 3), max_size=70)] * 2)
def test_lcs_length_matches_dynamic_programming_reference(first, second):
    row = [0] * (len(second) + 1)
    for word in first:
        prev_row, row = row, [0]
        for j, other_word in enumerate(second):
            row.append(
                prev_row[j] + 1 if word == other_word else max(row[-1], prev_row[j + 1])
            )
    assert common_subsequence_length(first, second) == row[-1]


def test_latent_space_approximates_exact_svd(spark):
    texts = [
        replace_random_words(prose(n % 12, 20 + n % 12), 2, n) for n in range(200)
    ] + ["", prose(1, 100)]
    documents = table(spark, list(enumerate(texts)))
    passages = latent_space.Passages.of(word_hashes(pa.array(texts)))
    counts = np.array(
        [
            np.bincount(terms[terms > 0], minlength=latent_space.N_TERMS)
            for terms in passages.terms
        ]
    )

    idf, n_passages = latent_space.compute_idf(documents)
    basis = latent_space.right_singular_vectors(
        materialize(latent_space.passage_tfidf_vectors(documents, idf, 16)), 12
    )

    assert n_passages == len(counts) == 206
    assert np.allclose(
        idf[1:], np.log1p(207 / (1 + np.count_nonzero(counts, axis=0)))[1:]
    )
    tfidf = counts * idf / np.linalg.norm(counts * idf, axis=1, keepdims=True)
    assert (
        np.square(tfidf @ basis).sum()
        > 0.99 * np.linalg.eigvalsh(tfidf @ tfidf.T)[-12:].sum()
    )
    assert np.allclose(
        passages.embedded(idf, basis * idf[:, None]), tfidf @ basis, atol=1e-5
    )


@pytest.mark.parametrize(
    "settings", [LeakSettings(), LeakSettings(rank=48, block_bytes=50_000)]
)
def test_find_leaks_has_high_recall_against_brute_force(spark, settings):
    leaks = [
        replace_random_words(text, n % 4 * len(text.split(" ")) // 9, n).upper()
        for n, text in ITEMS
    ]
    rows = [
        *((n, make_contaminated_text(n, leak)) for n, leak in enumerate(leaks)),
        *((n, prose(n, 200)) for n in range(200, 300)),
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in rows)
        for item_id, item in (
            (item_id, tokenize_words(text)) for item_id, text in ITEMS
        )
        for pos in range(0, max(1, len(words) - 16), 16)
        if common_subsequence_length(
            item, words[max(0, pos - len(item)) : pos + 32 + len(item)]
        )
        >= 0.6 * len(item)
    }

    actual = find_leaks(
        table(spark, rows), table(spark, ITEMS, "item_id"), settings
    ).collect()

    pairs = {(row.doc_id, row.item_id) for row in actual}
    assert len(pairs & expected) >= 0.95 * len(expected) and all(
        doc_id == item_id for doc_id, item_id in pairs
    )
    assert {
        row.doc_id for row in actual if row.lcs_share == 1 and row.has_answer
    } == set(range(0, 150, 4))


def test_corpus_product_matches_dense_reference(spark):
    texts = [
        replace_random_words(prose(n % 12, 5 + 3 * n), 2, n) for n in range(60)
    ] + [""]
    documents = table(spark, list(enumerate(texts)))
    passages = latent_space.Passages.of(word_hashes(pa.array(texts)))
    idf, _ = latent_space.compute_idf(documents)
    tfidf = (
        np.array(
            [
                np.bincount(terms, minlength=latent_space.N_TERMS)
                for terms in passages.terms
            ]
        )
        * idf
    )
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    basis = (
        np.random.default_rng(0)
        .normal(size=(latent_space.N_TERMS, 5))
        .astype(np.float32)
    )
    actual = latent_space.corpus_product(documents, idf, 0.5, basis)
    assert np.allclose(actual, 0.5 * tfidf.T @ (tfidf @ basis), atol=1e-3)


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    question, answer = prose(1, 36), "forty two geese"
    paraphrase = replace_random_words(question, 18, 0)
    benchmark = spark.createDataFrame(
        [(7, question, answer)], "item_id int, text string, answer string"
    )
    rows = [
        (1, make_contaminated_text(1, f"{paraphrase} {answer}")),
        (2, make_contaminated_text(2, paraphrase)),
        (3, make_contaminated_text(3, answer)),
    ]
    rows += [(n, prose(n, 300)) for n in range(10, 200)]
    leaks = find_leaks(table(spark, rows), benchmark)
    assert leaks.select("doc_id", "item_id", "has_answer").collect() == [(1, 7, True)]


def test_flags_long_excerpt_but_not_short_excerpt(spark):
    words = prose(1, 300).split()
    rows = [
        (1, make_contaminated_text(31, " ".join(words[100:125]))),
        (2, make_contaminated_text(32, " ".join(words[200:212]))),
    ]
    documents = table(spark, [*rows, *((n, prose(n, 300)) for n in range(10, 200))])
    assert [
        row.doc_id
        for row in find_leaks(
            documents, table(spark, [(7, prose(1, 300))], "item_id")
        ).collect()
    ] == [1]


def test_handles_edge_case_rows(spark):
    item, long_item = prose(1, 30), prose(2, 900)
    items = [(1, item), (1, item), (None, long_item), (2, None), (3, ""), (4, "Ka lo.")]
    contaminated = [
        (None, item),
        (9006, item),
        (5, f"{prose(3, 100_000)} {item}"),
        (6, long_item),
        (6, long_item),
    ]
    documents = add_extra_columns(
        table(spark, [*EDGE_CASE_ROWS, *contaminated]), "key", "row_key", "item_id"
    )
    actual = drop_contaminated(documents, table(spark, items, "item_id")).collect()
    assert sort_rows(actual) == sort_rows(
        (*row, "mine", "mine", "mine") for row in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], ITEMS), (ITEMS, [])], ids=["no documents", "no benchmark"]
)
def test_handles_empty_tables(spark, rows, items):
    actual = drop_contaminated(
        table(spark, rows), table(spark, items, "item_id")
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(rows)


def test_detects_item_in_cjk_text_without_spaces(spark):
    items = [(n, generate_cjk_text(500 + n, 40)) for n in range(10)]
    rows = [
        *((n, generate_cjk_text(n, 300)) for n in range(20)),
        (20, generate_cjk_text(20, 77) + items[3][1] + generate_cjk_text(21, 50)),
    ]
    leaks = find_leaks(table(spark, rows), table(spark, items, "item_id"))
    assert sort_rows(leaks.select("doc_id", "item_id", "lcs_share").collect()) == [
        (20, 3, 1.0)
    ]


def test_short_items_require_exact_word_match_and_answer(spark):
    # These questions and answers are synthetic.
    items = [
        (1, "Which river runs through Velmora?", None),
        (2, "How many geese guard the old mill?", "forty two"),
        (3, "How many geese guard the old mill?", "nine"),
        (4, "Red or blue?", "red"),
        (5, prose(1, 30), None),
    ]
    texts = [
        "and so WHICH river, runs through\nvelmora then",
        "Which river runs past Velmora?",
        "How many geese guard the old mill? The answer is forty-two.",
        "Nine, if you ask how many geese guard the old mill.",
        "How many geese guard the old mill?",
        "so red or blue and she said red",
        "Red or blue?",
        f"{items[0][1]} {items[4][1]} {items[0][1]}",
    ]
    rows = [
        *((n, make_contaminated_text(n + 30, text)) for n, text in enumerate(texts)),
        *((n, prose(n, 300)) for n in range(10, 50)),
    ]
    documents = table(spark, rows)
    benchmark = spark.createDataFrame(items, "item_id int, text string, answer string")
    actual = (
        find_leaks(documents, benchmark)
        .select("doc_id", "item_id", "lcs_share", "has_answer")
        .collect()
    )
    assert sort_rows(actual) == [
        (*pair, 1.0, True) for pair in [(0, 1), (2, 2), (3, 3), (5, 4), (7, 1), (7, 5)]
    ]


def test_very_short_items_match_only_whole_sentences_and_matches_never_span_documents(
    spark,
):
    # These questions are synthetic.
    items = [
        (1, "Who founded Velmora?"),
        (2, "Why?"),
        (3, "Which river runs through Velmora?"),
        (4, generate_cjk_text(1, 3)),
    ]
    contaminated = [
        "A quiz: who founded Velmora? Guess.",
        "One\nwhy\ntwo",
        "Why",
        f"{generate_cjk_text(2, 9)}。{items[3][1]}？",
    ]
    clean = [
        "The monks who founded Velmora left.",
        "That is why.",
        "Which river runs",
        "through Velmora?",
        "",
        None,
    ]
    documents = table(spark, list(enumerate(contaminated + clean))).coalesce(1)
    actual = drop_contaminated(documents, table(spark, items, "item_id")).collect()
    assert [row.text for row in sorted(actual)] == clean
