"""Small synthetic test corpora generated from random syllables."""

import random
import re

from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    "version",
    "row",
    "found",
    "size",
    "lot",
    "rank",
    "spans",
    "starts",
    "tags",
    "words",
    "source_key",
    "a.b",
)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(tokens, width=5):
    return {
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    }


class TextGenerator(random.Random):
    """Generate random words, lines and token edits."""

    def words(self, count, syllables="ba de fi go ku la me ni po ru sa té".split()):
        return [
            "".join(self.choices(syllables, k=self.randint(1, 4))) for _ in range(count)
        ]

    def text(self, count, **kwargs):
        return " ".join(self.words(count, **kwargs))

    def edited(self, tokens, num_edits):
        tokens = list(tokens)
        for _ in range(num_edits):
            index = self.randrange(len(tokens))
            tokens[index : index + self.randint(0, 1)] = self.words(self.randint(0, 2))
        return tokens


def documents(spark, rows, num_partitions=3):
    """Build a documents DataFrame from (id, text) rows with optional language and source."""
    padded = [
        (*row, *("xx", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return make_df(spark, DOCS_SCHEMA, padded).repartition(num_partitions)


def with_clashing_columns(docs):
    return docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS))


def make_edge_case_rows(first_id=9000):
    """Return rows with null, blank and long texts, a long word, unusual spaces, duplicate rows/ids and null ids."""
    generator = TextGenerator(99)
    duplicate_text = generator.text(70)
    long_text = "\n".join(generator.text(20) for _ in range(3000))
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "x",
        "é" * 100_000,
        "a\xa0b c\x1cd\x00 \U0001f600",
        long_text,
        duplicate_text,
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generator.text(70)),
        (None, duplicate_text),
        (None, None),
    ]
