"""Tests for the containment search against a brute-force comparison of all item-document pairs."""

import re

import pyarrow as pa
import pytest

from ledgerloom.llm.decontamination import (
    ItemIndex,
    drop_contaminated,
    find_benchmark_items,
)
from tests.llm.corpora import (
    TextGenerator,
    documents,
    make_edge_case_rows,
    shingle_set,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, values


def brute_force(rows, items, threshold=0.8):
    def tokenize(text):
        spaced = re.sub(
            "[\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff]",
            r" \g<0> ",
            re.sub("[。，？]", " ", text or ""),
        )
        return re.findall(r"[a-z0-9\x80-\U0010ffff]+", spaced.lower())

    tokenized = [
        (item_id, tokenize(text)) for item_id, text in set(items) if tokenize(text)
    ]
    shingled = [
        (item_id, min(len(words), 5), shingle_set(words, min(len(words), 5)))
        for item_id, words in tokenized
    ]
    for doc_id, text in rows:
        doc_shingles = {
            width: shingle_set(tokenize(text), width)
            for width in {width for _, width, _ in shingled}
        }
        for item_id, width, item_shingles in shingled:
            if (
                containment := len(item_shingles & doc_shingles[width])
                / len(item_shingles)
            ) >= threshold:
                yield {"doc_id": doc_id, "item_id": item_id, "containment": containment}


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id long, text string", items)


@pytest.mark.parametrize("index_text_bytes", [1 << 20, 5000])
def test_exact_edited_and_split_items_match_brute_force(spark, index_text_bytes):
    gen = TextGenerator(5)
    passages = [
        gen.words(count) for count in (5, 6, 9, 14, 20, 35, 36, 59, 130, 400) * 2
    ]
    items = [(item_id, " ".join(tokens)) for item_id, tokens in enumerate(passages)]
    items += [items[3], (None, items[4][1]), (90, None), (91, ""), (92, "ba de")]
    rows = make_edge_case_rows()
    for doc_id in range(300):
        tokens = gen.edited(gen.choice(passages), gen.choice([0, 0, 1, 2, 8]))
        split_at = gen.choice([0, len(tokens) // 2])
        text = " ".join(
            gen.words(doc_id)
            + tokens[:split_at]
            + gen.words(gen.choice([3, 3000]))
            + tokens[split_at:]
        )
        rows.append(
            (doc_id, text.upper().replace(" ", ", ") if doc_id % 5 == 0 else text)
        )
    matches_df = find_benchmark_items(
        documents(spark, rows),
        make_benchmark_df(spark, items),
        index_text_bytes=index_text_bytes,
    )
    expected = list(brute_force(rows, items))
    assert sum(row["containment"] < 0.9 for row in expected) > 10
    assert_same_rows(matches_df.select("doc_id", "item_id", "containment"), expected)


def test_drops_only_contaminated_rows(spark):
    item = TextGenerator(6).text(20)
    rows = [
        (1, f"so {item}"),
        (1, "clean"),
        (None, item),
        (None, "clean too"),
        (2, None),
        (3, item),
        (3, item),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, [(0, item)]))
    assert clean_df.columns == docs.columns
    assert values(clean_df, "doc_id", "text") == [
        (None, "clean too"),
        (1, "clean"),
        (2, None),
    ]
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == len(rows)
    assert drop_contaminated(
        documents(spark, []), make_benchmark_df(spark, [(0, item)])
    ).isEmpty()


def test_finds_short_items_and_items_without_spaces(spark):
    texts = [
        "Who painted Guernica first",
        "Guernica",
        "painted it",
        "谁最先画了格尔尼卡这幅画？",
        "画家",
        "ใครเป็นคนวาดภาพนี้",
    ]
    rows = [
        *enumerate(texts),
        (6, "So: who painted GUERNICA first?"),
        (7, "Who first painted Guernicas"),
    ]
    rows += [
        (8, "他问，谁最先画了格尔尼卡，这幅画。ok"),
        (9, "谁最先画了别的"),
        (10, f"ฉันถามว่า{texts[5]}ครับ"),
    ]
    matches_df = find_benchmark_items(
        documents(spark, rows), make_benchmark_df(spark, enumerate(texts))
    )
    cross_matches = [(0, 1), (6, 0), (6, 1), (8, 3), (10, 5)]
    assert values(matches_df, "doc_id", "item_id") == sorted(
        [*((n, n) for n in range(6)), *cross_matches]
    )
    assert_same_rows(
        matches_df.select("doc_id", "item_id", "containment"),
        brute_force(rows, list(enumerate(texts))),
    )


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_items_with_shared_prefix_match_brute_force(threshold):
    gen = TextGenerator(7)
    prefixes = [gen.words(8), gen.words(30)]
    passages = [
        gen.choice(prefixes) + gen.words(gen.choice([0, 1, 2, 5, 9, 40]))
        for _ in range(300)
    ]
    items = [(item_id, " ".join(tokens)) for item_id, tokens in enumerate(passages)]
    texts = [
        " ".join(gen.words(50) + gen.edited(tokens, gen.randrange(3)))
        for tokens in passages + prefixes
    ]
    index = ItemIndex.of(
        pa.table(list(map(list, zip(*items))), ["item_id", "text"]), 5, threshold
    )
    actual = [
        (row, item)
        for rows in index.matches(pa.array(texts))
        for row, item, _, _ in rows.tolist()
    ]
    expected = [
        (row["doc_id"], row["item_id"])
        for row in brute_force(enumerate(texts), items, threshold)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(("stem_words", "own_words"), [(8, 12), (18, 6)])
def test_shared_prefix_alone_yields_few_candidates(stem_words, own_words):
    prefix = TextGenerator(8).text(stem_words)
    items = [
        " ".join([prefix, *(f"w{item_id}x{pos}" for pos in range(own_words))])
        for item_id in range(50_000)
    ]
    index = ItemIndex.of(
        pa.table({"item_id": range(len(items)), "text": items}), 5, 0.8
    )
    texts = [
        f"{TextGenerator(seed).text(200)} {prefix} and so on" for seed in range(100)
    ]
    assert sum(map(len, index.overlaps(pa.array(texts)))) < len(texts) / 5
    assert [
        match[1]
        for rows in index.matches(pa.array([*texts, items[7]]))
        for match in rows
    ] == [7]


def test_drops_contaminated_rows_with_sharded_index_and_truncated_texts(spark):
    items = [(item_id, TextGenerator(item_id).text(20)) for item_id in range(3)]
    rows = [
        *items,
        (None, items[1][1]),
        (None, "clean"),
        (1, "clean too"),
        (7, items[0][1][:40]),
        (8, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    originals = documents(spark, [(7, items[0][1]), rows[3]])
    clean_df = drop_contaminated(
        docs, make_benchmark_df(spark, items), index_text_bytes=200, originals=originals
    )
    assert clean_df.columns == docs.columns
    assert values(clean_df, "doc_id", "text") == [
        (None, "clean"),
        (1, "clean too"),
        (8, None),
    ]
