"""Extract tagged facts from inline XBRL documents.

Filed markup is often not well-formed, which rules out Spark's XML functions. Each task therefore
scans its documents for the two fact elements and leaves all further processing to Spark.
"""

import codecs
import html
import re
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, posexplode_outer, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from ledgerloom.functions.text import WHITE_SPACE
from ledgerloom.schemas import TEXT, struct_of, extend_schema

# Check longer BOMs first: the UTF-32 LE BOM starts with the UTF-16 LE BOM.
# The last two entries match `<` in UTF-16 without a BOM.
_ENCODING_BY_PREFIX = (
    (codecs.BOM_UTF32_LE, "utf-32"),
    (codecs.BOM_UTF32_BE, "utf-32"),
    (codecs.BOM_UTF8, "utf-8-sig"),
    (codecs.BOM_UTF16_LE, "utf-16"),
    (codecs.BOM_UTF16_BE, "utf-16"),
    (b"<\x00", "utf-16-le"),
    (b"\x00<", "utf-16-be"),
)
_DECLARED_ENCODING = re.compile(
    rb"""<(?:\?xml[^<>]*?encoding|meta[^<>]*?charset)\s*=\s*["']?([\w.:-]+)""", re.I
)

_COMMENT = r"!--.*?(?:-->|\Z)"
_CDATA = r"!\[CDATA\[(.*?)(?:\]\]>|\Z)"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_FACT_NAME = r"(?P<element>(?:[^\s<>:/!]++:)?+non(?P<kind>fraction|numeric))(?=[\s/>])"
# Most facts contain plain text and are matched in one step. A tag may also be truncated at the end of the document.
_AFTER_ATTRIBUTES = r"(?:(?<!/)>(?P<plain>[^<]*+)</(?P=element)>|(?P<complete>>)|\Z)"
_FACT_TAG = re.compile(
    rf"<(?:{_FACT_NAME}(?P<attributes>{_ATTRIBUTES}){_AFTER_ATTRIBUTES}"
    rf"|/(?:[^\s<>:]++:)?+non(?P<closes>fraction|numeric)\s*+>|{_COMMENT}|{_CDATA})",
    re.I | re.S | re.A,
)
_ANY_MARKUP = re.compile(
    rf"<(?:{_COMMENT}|{_CDATA}|[A-Za-z/!?]{_ATTRIBUTES}>?|\Z)", re.S
)
_ATTRIBUTE = re.compile(
    r"""([^\s="']++)\s*+(?:=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_QUALIFIERS = {"context_ref": "contextref", "scale_attr": "scale", "sign_attr": "sign"}


@dataclass(frozen=True)
class FactParseOptions:
    """Options for parsing an element into a fact."""

    # The first non-empty attribute supplies the concept name; elements without one are skipped.
    concept_attributes: tuple[str, ...] = ("name", "concept")
    # Whether `31 <b>March</b>` is parsed as `31March`, matching legacy loaders, rather than `31 March`.
    trim_each_piece: bool = False
    # Whether to include the `context_ref`, `scale_attr` and `sign_attr` columns.
    with_qualifiers: bool = False

    @property
    def facts_type(self) -> ArrayType:
        """The Spark data type of a document's `facts` array."""
        field_names = [
            "fact_tag",
            "concept",
            *(_QUALIFIERS if self.with_qualifiers else ()),
            "fact_text",
        ]
        return ArrayType(struct_of(**dict.fromkeys(field_names, TEXT)))


@dataclass(frozen=True)
class FactReader:
    """Fact parser that is reused across the documents in a task."""

    reading: FactParseOptions

    def facts(self, content: bytes) -> list[tuple]:
        """Extract the facts from a document, tolerating malformed markup."""
        elements = (
            (self._described(kind, attributes), inner)
            for kind, attributes, inner in _find_fact_elements(_decode(content))
        )
        return [
            (*tag_fields, _extract_text(inner, self.reading))
            for tag_fields, inner in elements
            if tag_fields
        ]

    @cached_property
    def _described(self):
        """The start tag parser, memoized because filing software emits the same tags repeatedly."""
        return lru_cache(maxsize=1 << 14)(partial(_parse_start_tag, self.reading))


def with_facts(
    documents_df: DataFrame, reading: FactParseOptions = FactParseOptions()
) -> DataFrame:
    """Replace `doc_bytes` with a `facts` array, setting `parse_error` where `doc_bytes` is null."""
    reader = FactReader(reading)
    arrow_type = to_arrow_type(reading.facts_type)

    def parse_batches(batches):
        for batch in batches:
            facts = [
                reader.facts(content.as_py() or b"") for content in batch["doc_bytes"]
            ]
            yield batch.drop_columns("doc_bytes").append_column(
                "facts", pa.array(facts, arrow_type)
            )

    parse_error = when(
        col("doc_bytes").isNull(), "MissingContent: the document has no bytes"
    )
    documents_df = documents_df.withColumn("parse_error", parse_error)
    return documents_df.mapInArrow(
        parse_batches,
        extend_schema(
            documents_df.drop("doc_bytes").schema, struct_of(facts=reading.facts_type)
        ),
    )


def extract_facts(
    documents_df: DataFrame, reading: FactParseOptions = FactParseOptions()
) -> DataFrame:
    """Parse the documents in `doc_bytes` and return one row per fact, as in `explode_facts`."""
    return explode_facts(with_facts(documents_df, reading))


def explode_facts(parsed_df: DataFrame, keep_factless: bool = False) -> DataFrame:
    """Explode `facts` into one row per fact with a 1-based `fact_ord`, keeping the other document columns.

    With `keep_factless`, a document without facts produces one row with null fact columns.
    """
    explode = posexplode_outer if keep_factless else posexplode
    document_columns = parsed_df.drop("facts").columns
    facts_df = parsed_df.select(
        *document_columns, explode("facts").alias("index", "fact")
    )
    return facts_df.select(
        *document_columns, (col("index") + 1).alias("fact_ord"), "fact.*"
    )


def _decode(content: bytes) -> str:
    """Decode using the byte-order mark, falling back to the declared encoding and then UTF-8."""
    for prefix, encoding in _ENCODING_BY_PREFIX:
        if content.startswith(prefix):
            return content.decode(encoding, "replace")
    if declaration := _DECLARED_ENCODING.search(content):
        try:
            encoding = declaration[1].decode()
            # Only trust the declared encoding if it decodes its own name correctly.
            if declaration[1].decode(encoding) == encoding:
                return (
                    content.decode(encoding, "replace")
                    .encode("utf-8", "replace")
                    .decode()
                )
        except (LookupError, UnicodeError):
            pass
    return content.decode("utf-8", "replace")


def _find_fact_elements(markup: str) -> list[list[str]]:
    """Return the kind, attributes and inner markup of each fact element, in document order."""
    elements = []
    unclosed = {"fraction": [], "numeric": []}
    for tag in _FACT_TAG.finditer(markup):
        _, kind, attributes, plain_text, end_bracket, closing_kind, _ = tag.groups()
        if plain_text is not None or end_bracket:
            elements.append([kind, attributes, plain_text or ""])
            if end_bracket and not attributes.endswith("/"):
                unclosed[kind.lower()].append((elements[-1], tag.end()))
        elif closing_kind and unclosed[closing_kind.lower()]:
            element, start = unclosed[closing_kind.lower()].pop()
            element[-1] = markup[start : tag.start()]
    for element, start in unclosed["fraction"] + unclosed["numeric"]:
        element[-1] = markup[start:]
    return elements


def _parse_start_tag(
    reading: FactParseOptions, kind: str, attributes: str
) -> tuple | None:
    """Return a start tag's name, concept and qualifiers, or None if it has no concept."""
    pairs = reversed(_ATTRIBUTE.findall(attributes.removesuffix("/")))
    values = {name.lower(): _unescape("".join(value)) for name, *value in pairs}
    concept = next(filter(None, map(values.get, reading.concept_attributes)), None)
    qualifiers = (
        map(values.get, _QUALIFIERS.values()) if reading.with_qualifiers else ()
    )
    return (f"non{kind.capitalize()}", concept, *qualifiers) if concept else None


def _extract_text(inner_markup: str, reading: FactParseOptions) -> str:
    if "<" not in inner_markup:
        return _unescape(inner_markup).strip(WHITE_SPACE)
    # The split alternates between text and CDATA content, which must not be unescaped.
    parts = enumerate(_ANY_MARKUP.split(inner_markup))
    fragments = [
        part if index % 2 else _unescape(part) for index, part in parts if part
    ]
    if reading.trim_each_piece:
        fragments = [fragment.strip(WHITE_SPACE) for fragment in fragments]
    return "".join(fragments).strip(WHITE_SPACE)


def _unescape(text: str) -> str:
    """Unescape HTML entities, truncating decimal character references to eight significant digits.

    Python refuses to parse integers with thousands of digits. Eight digits already exceed the
    Unicode range, so truncating does not change the result.
    """
    return html.unescape(
        _DECIMAL_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
    )
