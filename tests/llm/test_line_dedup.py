"""Tests for deduplication of line runs (via winnowing) and single lines against a brute-force reference."""

import pytest

import corpus_pipeline
from ledgerloom.llm import queries
from ledgerloom.llm.line_dedup import (
    DEFAULT_SINGLE_LINE_THRESHOLDS,
    SingleLineThresholds,
    drop_repeated_lines,
    remove_repeated_lines,
)
from tests.llm.corpora import (
    TextGenerator,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, values


def brute_force(rows, length, singles=None):
    def iter_runs(doc_id, lines, length=length):
        non_blank = [
            (pos, line.strip(" \t\r\x0b\x0c"))
            for pos, line in enumerate(lines)
            if words(line)
        ]
        for start in range(len(non_blank) - length + 1 if doc_id is not None else 0):
            positions, content = zip(*non_blank[start : start + length])
            yield content, (doc_id, start), range(positions[0], positions[-1] + 1)

    first_pos, seen = {}, {}
    for doc_id, text in rows:
        for content, pos, _ in iter_runs(doc_id, (text or "").split("\n")):
            first_pos[content] = min(pos, first_pos.get(content, pos))
        for (line,), pos, _ in iter_runs(doc_id, (text or "").split("\n"), 1):
            seen.setdefault(line, set()).add(pos)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        removed = {
            line
            for content, pos, span in iter_runs(doc_id, lines)
            if first_pos[content] < pos
            for line in span
        }
        for (line,), pos, span in iter_runs(doc_id, lines, 1) if singles else ():
            if min(seen[line]) < pos and (
                len(line) >= singles.min_chars or len(seen[line]) >= singles.min_places
            ):
                removed.update(span)
        deduped_text = "\n".join(
            line for pos, line in enumerate(lines) if pos not in removed
        )
        yield {
            "doc_id": doc_id,
            "text": text and deduped_text,
            "n_removed_lines": len(removed),
        }


@pytest.mark.parametrize(
    ("run_lines", "gram_lines", "singles"),
    [
        (3, 2, None),
        (6, 2, None),
        (1, 1, None),
        (2, 1, None),
        (2, 1, DEFAULT_SINGLE_LINE_THRESHOLDS),
        (4, 2, SingleLineThresholds(min_chars=8, min_places=10_000)),
        (1, 1, SingleLineThresholds(min_chars=99, min_places=10_000)),
    ],
)
def test_line_removal_matches_brute_force(
    spark, large_inputs, run_lines, gram_lines, singles
):
    gen = TextGenerator(8)
    boilerplate = ["Home", " Home\r", "About us", "Légal", "", " "]
    rows = [
        (
            doc_id,
            "\n".join(
                gen.choice([*boilerplate * 2, gen.text(5)])
                for _ in range(gen.randint(0, 40))
            ),
        )
        for doc_id in gen.sample(range(-20, 500), 200)
    ] + make_edge_case_rows()
    deduped_df = remove_repeated_lines(
        with_clashing_columns(documents(spark, rows)), run_lines, gram_lines, singles
    )
    expected = list(brute_force(rows, run_lines, singles))
    assert sum(row["n_removed_lines"] for row in expected) > 500
    assert_same_rows(deduped_df.select(*expected[0]), expected)


def test_drops_document_only_when_all_words_are_removed(spark):
    docs = documents(
        spark,
        [
            (1, "a\nb\nc"),
            (2, "a\n\nb\nc\n"),
            (3, "x\na\nb\nc\ny"),
            (4, "a\nb"),
            (5, ""),
            (6, None),
        ],
    )
    deduped_df = drop_repeated_lines(with_clashing_columns(docs))
    assert deduped_df.columns == with_clashing_columns(docs).columns
    assert values(deduped_df, "doc_id", "text") == [
        (1, "a\nb\nc"),
        (3, "x\ny"),
        (5, ""),
        (6, None),
    ]
    assert remove_repeated_lines(documents(spark, [])).isEmpty()


def test_text_with_lower_hash_keeps_run_when_doc_ids_are_equal(spark):
    docs = documents(spark, [(1, "a\nb\nleft"), (1, "a\nb\nright")])
    (_, first), (_, second) = values(
        docs.selectExpr("hash(text) version", "text"), "version", "text"
    )
    assert values(remove_repeated_lines(docs), "text") == [
        first,
        second.removeprefix("a\nb\n"),
    ]


def test_stage_adds_n_chars_when_missing(spark):
    docs = documents(spark, [(1, "a\nb"), (2, "é\na\nb"), (3, None)]).select(
        "doc_id", "text"
    )
    assert values(corpus_pipeline.deduplicate_lines(spark, docs, ""), "n_chars") == [
        None,
        1,
        3,
    ]


def test_query_and_stage_deduplicate_line_pairs_and_long_or_frequent_lines(
    spark, tmp_path
):
    long_line = "a line of some length"
    rows = [
        (1, f"a\nb\n{long_line}\nrare"),
        (2, "x\na\n\nb\ny"),
        (3, f"z\n {long_line}\r"),
        *[(4, "w\nrare")] * 5,
    ]
    rows += [(doc_id, f"Home\n{doc_id}") for doc_id in range(5, 10)]
    expected = [rows[0], (2, "x\ny"), (3, "z"), *[(4, "w\nrare")] * 5, (5, "Home\n5")]
    expected += [(doc_id, str(doc_id)) for doc_id in range(6, 10)]
    docs = documents(spark, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        values(queries.deduplicated_lines(spark, str(tmp_path)), "doc_id", "text")
        == expected
    )
    assert (
        values(
            corpus_pipeline.deduplicate_lines(spark, docs, str(tmp_path)),
            "doc_id",
            "text",
        )
        == expected
    )
