"""Test the named corpus queries on the shared tables against brute-force results and held-out labels."""

import hashlib
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from ledgerloom.llm import queries
from ledgerloom.llm.collocations import COLLOCATIONS_SQL
from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.line_dedup import DEFAULT_SINGLE_LINE_THRESHOLDS
from ledgerloom.llm.mixing import plan_mix
from ledgerloom.llm.quality_classifier import cotrain, passes_quality_filter
from ledgerloom.llm.quality_rules import evaluate_rules
from tests.llm import (
    test_decontamination,
    test_jaccard_join,
    test_line_dedup,
    test_quality_rules,
    test_substring_dedup,
)
from tests.llm.test_bpe import load_public_tokenizer
from tests.support import assert_same_rows, make_df, explain_plan, read_rows, values


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def rows(tables):
    return [(row["doc_id"], row["text"]) for row in read_rows(tables, "documents")]


def test_quality_ledger(spark, tables, rows):
    expected = [test_quality_rules.compute_expected_metrics(*row) for row in rows]
    for row in expected:
        row["base_failed"] = (
            row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"]
        )
    ledger_df = queries.quality_ledger(spark, tables)
    assert_same_rows(ledger_df.select(ledger_df.columns[:7]), expected)
    assert ledger_df.filter("base_failed AND kept").isEmpty()


def test_deduplicated_passages(spark, tables, rows):
    expected = list(test_substring_dedup.brute_force(rows, 50))
    for row in expected:
        row["kept_sha256"] = hashlib.sha256(row.pop("text").encode()).hexdigest()
    assert_same_rows(queries.deduplicated_passages(spark, tables), expected)


def test_deduplicated_lines(spark, tables, rows):
    assert_same_rows(
        queries.deduplicated_lines(spark, tables),
        test_line_dedup.brute_force(rows, 2, DEFAULT_SINGLE_LINE_THRESHOLDS),
    )


def test_near_duplicate_classes(spark, tables, rows):
    assert_same_rows(
        queries.near_duplicate_classes(spark, tables),
        test_jaccard_join.brute_force(rows),
    )


def test_benchmark_leaks(spark, tables, rows):
    items = [(row["item_id"], row["text"]) for row in read_rows(tables, "benchmark")]
    assert_same_rows(
        queries.benchmark_leaks(spark, tables),
        test_decontamination.brute_force(rows, items),
    )


def test_archived_pages(spark, tables):
    first_id_by_payload, expected = {}, []
    for page in sorted(read_rows(tables, "pages"), key=lambda page: page["page_id"]):
        page_id = page["page_id"]
        payload = (page["html"] or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record)
        )
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert values(queries.archived_pages(spark, tables), *columns) == expected


def test_page_verdicts(spark, tables):
    # Two synthetic training URLs are enough because this test does not validate the model's score.
    train_df = make_df(
        spark,
        "url string, blocked boolean",
        [("http://casino.test/", True), ("http://a.test/", False)],
    )
    results_by_id = {
        row.page_id: row
        for row in queries.page_verdicts(spark, tables, train_df).collect()
    }
    for page in read_rows(tables, "pages"):
        host, slash, rest = re.split("[?#]", (page["url"] or "").partition("://")[2])[
            0
        ].partition("/")
        host, path, row = (
            host.encode().lower().decode(),
            slash + rest,
            results_by_id.pop(page["page_id"]),
        )
        host_rules = [
            rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
        ]
        matches = [
            (len(rule.name), rule.name, rule.verdict)
            for rule in host_rules
            if path.startswith(rule.path)
        ]
        _, *decision = max(
            matches, default=(0, None, "block" if row.block_score > 0.5 else "allow")
        )
        assert row[1:5] == (host, path, *decision)
    assert not results_by_id


def test_source_mix(spark, tables):
    docs = {row["doc_id"]: row for row in read_rows(tables, "documents")}
    totals = Counter()
    sampled_sizes = Counter()
    for doc in docs.values():
        doc["size"] = len((doc["text"] or "").encode().split())
        totals[doc["source"]] += doc["size"]
    sources = sorted(totals, key=lambda source: (source is None, source))
    weights, capped = {
        source: queries.SOURCE_WEIGHTS[i % 3] for i, source in enumerate(sources)
    }, {}
    for _ in sources:
        scale = (totals.total() - sum(capped.values())) / sum(
            weights[source] for source in sources if source not in capped
        )
        capped |= {
            source: 3 * totals[source]
            for source in sources
            if scale * weights[source] > 3 * totals[source]
        }
    targets = {source: scale * weights[source] for source in sources} | capped
    mix = queries.source_mix(spark, tables).collect()
    assert sorted(row.doc_id for row in mix) == sorted(docs)
    for row in mix:
        size, source = docs[row.doc_id]["size"], docs[row.doc_id]["source"]
        assert (row.size, row.source_size, row.target) == (
            size,
            totals[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 3 * size
        sampled_sizes[source] += row.taken
    for source in sources:
        max_doc_size = max(
            doc["size"] for doc in docs.values() if doc["source"] == source
        )
        assert abs(sampled_sizes[source] - targets[source]) <= max_doc_size


def test_phrase_collocations(spark, tables):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tables}/documents.parquet").create_view("documents")
        expected = pa.table(conn.sql(COLLOCATIONS_SQL)).to_pylist()
    assert expected
    assert_same_rows(queries.phrase_collocations(spark, tables), expected)


def test_token_digests(spark, tables, rows):
    tokenizer = load_public_tokenizer(queries.TOKENIZER_FILE)
    expected = []
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        texts = {
            "ids_sha256": " ".join(map(str, token_ids)),
            "decoded_sha256": tokenizer.decode(token_ids, False),
        }
        digests = {
            name: hashlib.sha256(text.encode()).hexdigest()
            for name, text in texts.items()
        }
        expected.append({"doc_id": doc_id, "n_tokens": len(token_ids), **digests})
    digests = queries.token_digests(spark, tables)
    assert_same_rows(digests, expected)
    assert (
        "Exchange" not in explain_plan(digests)
        and explain_plan(digests).count("bpe_encode(") == 1
    )


def test_language_detection_holdout_accuracy(spark, tables):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(tables, "documents")}
    holdout_rows = (
        queries.document_languages(spark, tables).filter("held_out").collect()
    )
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in holdout_rows]) > 0.98


def test_quality_classifier_holdout_accuracy(spark, tables):
    docs_df, labels_df = (
        queries.read_table(spark, tables, name) for name in ("documents", "labels")
    )
    passes = passes_quality_filter(
        cotrain(docs_df, labels_df.filter("doc_id % 4 > 0")).scores()
    )
    is_correct_df = docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id").select(
        passes == expr("quality = 1 AND toxic = 0")
    )
    assert np.mean(is_correct_df.collect()) > 0.92


def test_filtering_and_mixing_do_not_shuffle_or_sort_text(spark, tables):
    docs_df, benchmark_df = (
        queries.read_table(spark, tables, name) for name in ("documents", "benchmark")
    )
    for df in (
        evaluate_rules(docs_df),
        plan_mix(docs_df, queries.SOURCE_WEIGHTS).documents(docs_df),
    ):
        assert not re.search(r"\) (Exchange|Sort|\w*(Python|Arrow))", explain_plan(df))
    assert not re.search(
        "Exchange|Join", explain_plan(drop_contaminated(docs_df, benchmark_df))
    )
