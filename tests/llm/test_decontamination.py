"""Test the prefix-filtered decontamination join against a brute-force sliding-window search."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from tests.llm.corpus import (
    Rows,
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    read_table,
    write_tables,
)
from tests.support import rows
from wicketworks.llm import decontamination, queries
from wicketworks.llm.decontamination import drop_contaminated, find_contamination


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def build_window_index(benchmark: Rows, window_size: int) -> dict[tuple[str, ...], set]:
    window_index = defaultdict(set)
    for item_id, text in benchmark:
        words = split_words(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            window_index[words[start : start + window_size]] |= {item_id} - {None}
    return window_index


def test_query_matches_brute_force(spark, sample, tmp_path):
    passage = generate_text(1, 30)
    benchmark = read_table(sample, "benchmark") + [
        (100, passage),
        (100, passage),
        (99, passage),
        (None, "lone item"),
    ]
    benchmark += [
        (101, None),
        (102, "?!"),
        (103, "ONE"),
        (104, "ho " * 40),
        (105, "two words"),
        (106, "a b c d"),
    ]
    documents = (
        read_table(sample, "documents")
        + edge_case_rows()
        + [(2000, f"x {passage.replace(' ', ' -- ')} y")]
    )
    documents += [
        (2001, "ho " * 500),
        (2002, "ends in two"),
        (2003, "words; A,b.C d"),
        (2004, "a lone item"),
    ]
    documents += [
        (2005, " ".join(passage.split()[:9])),
        (2006, " ".join(passage.split()[5:15])),
        (None, passage),
    ]

    window_index = build_window_index(benchmark, 10)
    expected = []
    lengths = set(map(len, window_index))
    for doc_id, text in documents:
        words, matched_positions, matched_ids = split_words(text), set(), set()
        for start, length in (
            (start, length)
            for length in lengths
            for start in range(len(words) - length + 1)
        ):
            if words[start : start + length] in window_index:
                matched_positions.update(range(start, start + length))
                matched_ids |= window_index[words[start : start + length]]
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_ids),
                digest,
                bool(matched_positions),
            )
        )
    data_dir = write_tables(tmp_path, documents=documents, benchmark=benchmark)
    assert rows(queries.benchmark_contamination(spark, data_dir)) == sort_rows(expected)


def test_partial_containment_is_exact_with_saturated_filters(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 1)
    rng = random.Random(0)
    documents, benchmark = (
        [
            (i, " ".join(rng.choices("abcde", k=rng.randint(5, 40))))
            for i in range(n_rows)
        ]
        for n_rows in (80, 6)
    )
    expected = []
    for doc_id, text in documents:
        words, matched_positions, matched_ids = split_words(text), set(), set()
        for window, item_ids in build_window_index(benchmark, 6).items():
            for start in range(len(words) - len(window) + 1):
                shingle_matches = [
                    words[start + offset :][:2] == window[offset:][:2]
                    for offset in range(len(window) - 1)
                ]
                if 100 * sum(shingle_matches) >= 60 * len(shingle_matches):
                    matched_positions.update(range(start, start + len(window)))
                    matched_ids |= item_ids
        expected.append((doc_id, sorted(matched_positions), sorted(matched_ids)))
    matched_ids = spark.createDataFrame(benchmark, "item_id long, text string")
    result_df = find_contamination(
        create_documents_df(spark, documents),
        matched_ids,
        window_words=6,
        shingle_words=2,
        percent=60,
    )
    assert rows(result_df, "doc_id", "hit_words", "item_ids") == expected


def test_drops_only_contaminated_rows(spark):
    clean_docs = edge_case_rows()
    input_df = create_documents_df(
        spark, [*clean_docs, (9000, "The Secret Answer!"), (None, "the secret answer")]
    )
    result_df = drop_contaminated(
        input_df,
        spark.createDataFrame([("q1", "secret answer")], "item_id string, text string"),
    )
    assert result_df.dtypes == input_df.dtypes and rows(
        result_df, "doc_id", "text"
    ) == sort_rows(clean_docs)


def test_empty_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=[(1, "two words")], benchmark=[])
    assert rows(
        queries.benchmark_contamination(spark, data_dir), "n_words", "contaminated"
    ) == [(2, False)]
    data_dir = write_tables(tmp_path, documents=[], benchmark=[(1, "two words")])
    assert rows(queries.benchmark_contamination(spark, data_dir)) == []
