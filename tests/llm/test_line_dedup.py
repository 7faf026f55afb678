"""Test boilerplate removal against hand-computed cases and exact counts."""

import hashlib

import pytest

from gaugebook.llm.line_dedup import find_cross_site_lines, remove_boilerplate
from tests.builders import collect_sorted
from tests.llm.corpus import documents, prose, with_conflicting_columns

CASES = [
    ("a", "Menu\nfirst\n\nTwo sites\nMenu", "first\n\nTwo sites", 2),
    ("b", "second\r\n  Menu \r\n\r\nTwo sites\n", "second\r\n\r\nTwo sites\n", 1),
    ("c", "Menu", "", 1),
    (
        "c",
        "menu\n\nOne site\nOne site\nOne site",
        "menu\n\nOne site\nOne site\nOne site",
        0,
    ),
    (None, "Two sites\nMenu", "Two sites", 1),
    ("d", None, None, 0),
    ("e", "", "", 0),
]


@pytest.mark.parametrize("joins", ["spark", "without_broadcasts"])
def test_removes_only_lines_meeting_distinct_site_threshold(spark, request, joins):
    request.getfixturevalue(joins)
    sites, texts, _, _ = zip(*CASES)
    docs = with_conflicting_columns(
        documents(spark, texts, sources=sites), "n_removed_lines", "line_hash", "site"
    )
    cleaned = remove_boilerplate(docs, min_sites=3)
    assert cleaned.columns == docs.columns
    assert collect_sorted(cleaned, "doc_id", "text", "n_removed_lines") == [
        (n, *case[2:]) for n, case in enumerate(CASES)
    ]


def test_handles_null_ids_duplicate_ids_and_long_texts(spark):
    long_text = "\n".join(f"line {n}\nMenu" for n in range(50_000))
    docs = documents(
        spark, ["x\nMenu", "x\nMenu", "Menu\ny", long_text], [1, 1, 1, None], "aabb"
    )
    assert collect_sorted(remove_boilerplate(docs, min_sites=2), "doc_id", "text") == [
        (None, long_text.replace("\nMenu", "")),
        (1, "x"),
        (1, "x"),
        (1, "y"),
    ]


def test_site_counts_are_exact_near_threshold_and_approximate_otherwise(spark):
    site_counts = [3, 1_000, *range(1_990, 2_010), 4_000]
    texts = [
        "\n".join(f"on {n} sites" for n in site_counts if site < n)
        for site in range(max(site_counts))
    ]
    docs = documents(spark, texts, sources=[f"site{n}" for n in range(len(texts))])
    by_hash = {
        row.line_hash: row for row in find_cross_site_lines(docs, 2_000).collect()
    }
    by_site_count = {
        n: by_hash.get(hashlib.md5(f"on {n} sites".encode()).hexdigest())
        for n in site_counts
    }
    assert [n for n in site_counts if by_site_count[n]] == [*range(2_000, 2_010), 4_000]
    assert all(
        by_site_count[n].is_exact and by_site_count[n].sites == n
        for n in range(2_000, 2_010)
    )
    assert not by_site_count[4_000].is_exact
    assert by_site_count[4_000].sites == pytest.approx(4_000, rel=0.15)


@pytest.mark.parametrize("joins", ["spark", "without_broadcasts"])
def test_keeps_first_copy_of_syndicated_text_without_boilerplate(spark, request, joins):
    request.getfixturevalue(joins)
    article = prose(1, 300)
    cases = [
        (None, "a", article, ""),
        (1, "a", "Menu\nnews", "news"),
        (2, "b", f"Menu\n{article}", article),
        (2, "b", f"Menu\n{article}", article),
        (3, "c", f"Menu\n{article}", ""),
        (4, "d", f"{article}\na comment", "a comment"),
        (5, None, None, None),
    ]
    ids, sites, texts, expected = zip(*cases)
    docs = with_conflicting_columns(
        documents(spark, texts, ids, sites), "own", "shared", "chars", "_cuts"
    )
    cleaned = remove_boilerplate(docs, min_sites=3, originals_by="doc_id")
    assert cleaned.columns == [*docs.columns, "n_removed_lines"]
    assert collect_sorted(cleaned, "doc_id", "text") == list(zip(ids, expected))


@pytest.mark.parametrize("doc_id", [7, None])
def test_selects_one_original_when_ids_tie(spark, doc_id):
    article = prose(1, 300)
    docs = documents(spark, [f"{article}\n{n}" for n in range(3)], [doc_id] * 3, "abc")
    cleaned = remove_boilerplate(docs, min_sites=3, originals_by="doc_id")
    assert sorted(text[:-1] for (text,) in collect_sorted(cleaned, "text")) == [
        "",
        "",
        f"{article}\n",
    ]


@pytest.mark.parametrize("originals_by", [None, "doc_id"])
def test_empty_input_returns_no_rows(spark, originals_by):
    assert (
        remove_boilerplate(documents(spark, []), originals_by=originals_by).collect()
        == []
    )
