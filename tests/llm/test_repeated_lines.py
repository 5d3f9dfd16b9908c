from __future__ import annotations

import re
from collections import defaultdict

from nearbite.llm.repeated_lines import (
    drop_repeated_lines,
    build_keep_bitmaps,
    with_kept_lines,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    Rows,
    sort_rows,
    prose,
    table,
    add_extra_columns,
)

NOTICE = "All rights reserved by Émile"


def deduplicate_lines(rows: Rows) -> list[tuple]:
    def normalize(line: str) -> str:
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r")
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id: int | None, line: str) -> bool:
        return (
            doc_id is None
            or len(doc_ids_by_line[normalize(line)]) < 3
            or doc_id == max(doc_ids_by_line[normalize(line)])
        )

    return [
        (
            n,
            "\n".join(
                line for line in (text or "").split("\n") if should_keep(n, line)
            ),
        )
        for n, text in rows
    ]


def test_line_in_three_or_more_documents_is_kept_only_in_highest_doc_id(spark):
    rows = [
        (1, f"{NOTICE}\nshort\n{'é' * 19}\nheld by two documents only"),
        (
            2,
            f"\t {NOTICE.replace('rights', 'RIGHTS')}\r\nshort\n{'é' * 19}\nheld by two documents only\n",
        ),
        (2, "held by two documents only"),
        (3, f"{NOTICE}\nshort\n{'é' * 19}\n{NOTICE}"),
        (4, NOTICE.lower()),
        (
            0,
            "\n".join(
                [
                    NOTICE if line_idx in (0, 63, 64, 199) else str(line_idx)
                    for line_idx in range(200)
                ]
            ),
        ),
        (-1, NOTICE),
        (None, NOTICE),
        *EDGE_CASE_ROWS,
    ]
    documents = add_extra_columns(
        table(spark, rows), "keep", "KEPT", "lines", "row_key", "n_lines"
    )
    deduplicated = drop_repeated_lines(documents)
    assert deduplicated.columns == documents.columns
    assert sort_rows(deduplicated.collect()) == sort_rows(
        (*row, *["mine"] * 5) for row in deduplicate_lines(rows)
    )


def test_bitmaps_store_only_64_bit_words_with_dropped_lines(spark):
    documents = table(
        spark, [(1, "\n" * 130 + NOTICE), (2, NOTICE), (3, NOTICE), (4, None)]
    )
    bitmaps = build_keep_bitmaps(documents)
    assert dict(bitmaps.select("doc_id", "keep").collect()) == {
        1: {2: ~0b100},
        2: {0: ~1},
    }
    counts = with_kept_lines(documents, bitmaps).select(
        "doc_id", "kept.n_lines", "kept.n_dropped"
    )
    assert sorted(counts.collect()) == [(1, 131, 1), (2, 1, 1), (3, 1, 0), (4, 1, 0)]


def test_hash_collision_does_not_apply_bitmap_to_wrong_document(spark):
    documents = table(spark, [(1, f"{NOTICE}\nmine"), (2, NOTICE), (3, NOTICE)])
    bitmaps = build_keep_bitmaps(documents)
    colliding_bitmaps = bitmaps.selectExpr("doc_id + 100", "row_key", "map(0, 0L)")
    deduplicated = with_kept_lines(documents, bitmaps.union(colliding_bitmaps)).select(
        "doc_id", "kept.text"
    )
    assert sorted(deduplicated.collect()) == [(1, "mine"), (2, ""), (3, NOTICE)]


def test_lines_spanning_range_partitions_are_counted_globally(spark):
    repeated_text = "\n".join(["sung by just two documents"] * 3_000)
    rows = [(n, f"{prose(n, 9)}\n{NOTICE}\n{NOTICE}") for n in range(4_000)]
    rows += [(-1, repeated_text), (-2, repeated_text + "\n" + repeated_text)]
    assert sort_rows(drop_repeated_lines(table(spark, rows)).collect()) == sort_rows(
        deduplicate_lines(rows)
    )


def test_handles_empty_input(spark):
    assert drop_repeated_lines(table(spark, [])).isEmpty()
